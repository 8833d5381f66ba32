"""Strict parsing, schema validation and canonical serialization of JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal

_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
# JSON Schema range and length keywords, mapped to the type they apply to and their comparison.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_COMBINATORS = {"allOf": all, "anyOf": any, "oneOf": lambda results: sum(results) == 1}
_OTHER_KEYWORDS = (
    "type enum const pattern required properties additionalProperties items".split()
)
_ANNOTATIONS = (
    "$schema $comment title description default examples format deprecated".split()
)
_ENCODER = json.JSONEncoder(ensure_ascii=False)


def parse(text: str) -> object:
    """Parse a JSON string, raising `ValueError` on duplicate keys or non-finite numbers."""

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("A key is repeated.")
        return members

    def parse_finite(number: str) -> float:
        if not math.isfinite(value := float(number)):
            raise ValueError("A number is not finite.")
        return value

    return json.loads(
        text,
        object_pairs_hook=reject_duplicate_keys,
        parse_float=parse_finite,
        parse_constant=parse_finite,
    )


def canonical(value: object) -> str:
    """Serialize a value as RFC 8785 canonical JSON, except that integers keep full precision."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be", "surrogatepass"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float):
        normalized = Decimal(repr(value + 0.0)).normalize()
        return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")
    # Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
    return _ENCODER.encode(value).encode(errors="backslashreplace").decode()


def check_schema(schema: Mapping | bool) -> None:
    """Raise `ValueError` for unsupported keywords, which `iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema).difference(
        _LIMITS, _COMBINATORS, _OTHER_KEYWORDS, _ANNOTATIONS
    ):
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unsupported))}."
        )
    for subschema in (
        *schema.get("properties", {}).values(),
        *(option for keyword in _COMBINATORS for option in schema.get(keyword, [])),
        schema.get("additionalProperties", True),
        schema.get("items", True),
    ):
        check_schema(subschema)


def iter_violations(
    value: object,
    schema: Mapping | bool,
    is_placeholder: Callable[[object], bool] = lambda value: False,
    path: str = "$",
) -> Iterator[str]:
    """Yield `path: keyword` for each JSON Schema constraint that `value` violates.

    Values for which `is_placeholder` is true are not yet resolved, so they match any type.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or is_placeholder(value):
        return
    json_type = _TYPES[type(value)]
    value_types = (
        {json_type, "integer"}
        if json_type == "number" and value == int(value)
        else {json_type}
    )
    allowed = schema.get("type", json_type)
    checks = {
        "type": not value_types.isdisjoint(
            [allowed] if isinstance(allowed, str) else allowed
        )
    }
    for keyword, rule in schema.items():
        if keyword in ("enum", "const"):
            choices = rule if keyword == "enum" else [rule]
            checks[keyword] = canonical(value) in map(canonical, choices)
        elif keyword == "pattern" and json_type == "string":
            checks[keyword] = re.search(rule, value)
        elif keyword in _LIMITS and json_type == _LIMITS[keyword][0]:
            checks[keyword] = _LIMITS[keyword][1](
                value if json_type == "number" else len(value), rule
            )
        elif keyword in _COMBINATORS:
            results = [
                not any(iter_violations(value, option, is_placeholder))
                for option in rule
            ]
            checks[keyword] = _COMBINATORS[keyword](results)
    yield from (
        f"{path}: {keyword}" for keyword, passed in checks.items() if not passed
    )

    if json_type == "array":
        for i, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), is_placeholder, f"{path}[{i}]"
            )
    elif json_type == "object":
        missing = (key for key in schema.get("required", []) if key not in value)
        yield from (f"{path}.{key}: required" for key in missing)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                value[key], subschema, is_placeholder, f"{path}.{canonical(key)[1:-1]}"
            )
