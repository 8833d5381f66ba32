"""Strict JSON parsing for untrusted payloads of any size and depth, entirely in the JVM.

The fast path parses a payload once. Spark's JSON functions stop after the first value, so they
accept `{}{}` and `{} junk`. To force the parser to consume the whole payload, it is wrapped in an
array and followed by an end marker. The payload is exactly one JSON value if the array has two
items and the second is the marker. The marker is random, so a payload cannot forge it and close
the array early.

Spark's parser reformats numbers and rejects very long keys, very long numbers and very deep
nesting. The slow path therefore tokenizes the raw text. It is used when non-string values are
needed, or when the parser rejects a payload that is long enough to have hit one of those limits.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    reverse,
    struct,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from crowdpulse.primitives.columns import bind_once

# Required keys for every reaction event.
EVENT_FIELDS = ("user_id", "emoji_type", "timestamp")

_MARKER = secrets.token_hex(6)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_UNLIMITED_DEPTH_OPTIONS = {"maxNestingDepth": str(2**31 - 1)}
# Payloads up to this size cannot hit any parser limit.
_FAST_PATH_MAX_BYTES = 990

_EMPTY_VALUE = (
    r'\A\s*(?:null|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|""|\[\s*\]|\{\s*\})\s*\z'
)
_NON_STRING_FIELD = r'"\s*+:\s*+[^"n]'
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches must be contiguous, so only lexically valid text yields the empty end-of-input token.
_TOKEN = rf"\G[ \t\r\n]*+({_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,]|\z)"
# Maps a value's first character to its JSON type; anything else is a number.
_TYPES = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _decode_utf8(payload: Column) -> Column:
    return try_validate_utf8(payload.cast("string"))


def _parse_with_marker(text: Column, item_type: str, marker_item: str) -> Column:
    wrapped = concat(lit('{"items":['), text, lit(f",{marker_item}]}}"))
    return from_json(
        wrapped, f"items array<{item_type}>, error string", _STRICT_JSON_OPTIONS
    )


def _has_two_items(parsed: Column) -> Column:
    return parsed["error"].isNull() & (array_size(parsed["items"]) == 2)


def _may_exceed_parser_limits(text: Column) -> Column:
    return octet_length(text) > _FAST_PATH_MAX_BYTES


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 1)


def _is_single_value(tokens: Column) -> Column:
    """Return whether the tokens form exactly one JSON value.

    Strings and numbers are replaced with short placeholders to stay within parser limits. The
    result is parsed both as an object value and inside an array; only one value is valid in both.
    """

    def normalize_token(token: Column) -> Column:
        is_string = token.startswith('"')
        is_number = token.rlike(r"^[-\d]")
        return when(is_string, '""').when(is_number, "0").otherwise(token)

    def is_parseable(normalized: Column) -> Column:
        wrapped = format_string(
            '{"value":%s,"item":[%s],"end":true}', normalized, normalized
        )
        return from_json(wrapped, "end boolean", _UNLIMITED_DEPTH_OPTIONS)["end"]

    normalized = array_join(transform(tokens, normalize_token), " ")
    return (
        array_contains(tokens, "") & bind_once(normalized, is_parseable)
    ).eqNullSafe(True)


def _unescape(token: Column) -> Column:
    return from_json(concat(lit("["), token, lit("]")), "array<string>")[0]


def _tokens_to_text(tokens: Column) -> Column:
    """Unescape a string value, or serialize other values as compact JSON with minimal escaping."""

    def normalize_escapes(token: Column) -> Column:
        normalized = btrim(to_json(array(_unescape(token))), lit("[]"))
        return when(token.contains("\\"), normalized).otherwise(token)

    first = tokens[0]
    compact_json = array_join(transform(tokens, normalize_escapes), "")
    return when(first.startswith('"'), _unescape(first)).when(
        first != "null", compact_json
    )


def _extract_members(text: Column) -> Column:
    """Return each top-level `key` and its value's `tokens`, or null if not one valid object."""

    def make_state(depth: Column, pos: Column, boundaries: Column) -> Column:
        return struct(depth.alias("depth"), pos.alias("at"), boundaries.alias("cuts"))

    def update_state(state: Column, token: Column) -> Column:
        depth = state["depth"]
        pos = state["at"]
        boundaries = state["cuts"]
        ends_member = (depth == 1) & token.isin(",", "}") & (pos > 1)
        depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast(
            "int"
        )
        new_boundaries = when(ends_member, array_append(boundaries, pos)).otherwise(
            boundaries
        )
        return make_state(depth + depth_delta, pos + 1, new_boundaries)

    def split_members(tokens: Column) -> Column:
        def build_member(start: Column, end: Column) -> Column:
            value = F.slice(tokens, start + 4, end - start - 3)
            return struct(
                _unescape(tokens[start + 1]).alias("key"), value.alias("tokens")
            )

        def split_at(boundaries: Column) -> Column:
            return transform(
                array_remove(boundaries, 0),
                lambda end, i: build_member(boundaries[i], end),
            )

        boundaries = aggregate(
            tokens, make_state(lit(0), lit(0), array(lit(0))), update_state
        )["cuts"]
        return when(
            (get(tokens, 0) == "{") & _is_single_value(tokens),
            bind_once(boundaries, split_at),
        )

    return bind_once(_tokenize(text), split_members)


def _fields(keys: Column, values: Column) -> Column:
    return when(keys.isNotNull(), struct(keys.alias("keys"), values.alias("values")))


def _parse_fields(text: Column) -> Column:
    def extract_fields(parsed: Column) -> Column:
        has_marker = map_contains_key(get(parsed["items"], 1), _MARKER)
        field_map = get(parsed["items"], 0)
        is_valid = _has_two_items(parsed) & has_marker
        return when(is_valid, _fields(map_keys(field_map), map_values(field_map)))

    return bind_once(
        _parse_with_marker(text, "map<string,string>", f'{{"{_MARKER}":null}}'),
        extract_fields,
    )


def object_fields(payload: Column) -> Column:
    """Return a payload's top-level `keys` and `values`, or null if not one strict JSON object.

    Strings are unescaped. Other values become compact JSON text, preserving the original number
    formatting. Duplicate keys are retained, so look up values with `field_value`.
    """

    def members_to_fields(members: Column) -> Column:
        return _fields(members["key"], transform(members["tokens"], _tokens_to_text))

    def parse_object(text: Column) -> Column:
        has_non_string = text.rlike(_NON_STRING_FIELD)
        return coalesce(
            when(~has_non_string, _parse_fields(text)),
            when(
                _may_exceed_parser_limits(text) | has_non_string,
                bind_once(_extract_members(text), members_to_fields),
            ),
        )

    return bind_once(_decode_utf8(payload), parse_object)


def object_keys(payload: Column) -> Column:
    """Return only the `keys` of `object_fields`; cheaper because value formatting is ignored."""

    def parse_keys(text: Column) -> Column:
        fallback_keys = when(
            _may_exceed_parser_limits(text), _extract_members(text)["key"]
        )
        return coalesce(_parse_fields(text)["keys"], fallback_keys)

    return bind_once(_decode_utf8(payload), parse_keys)


def is_json_value(payload: Column) -> Column:
    """Return whether a payload is valid UTF-8 and exactly one strict JSON value of any type."""

    def has_end_marker(parsed: Column) -> Column:
        return _has_two_items(parsed) & get(parsed["items"], 1).eqNullSafe(_MARKER)

    text = _decode_utf8(payload)
    return (
        when(
            bind_once(
                _parse_with_marker(text, "string", f'"{_MARKER}"'), has_end_marker
            ),
            True,
        )
        .when(
            _may_exceed_parser_limits(text),
            bind_once(_tokenize(text), _is_single_value),
        )
        .otherwise(False)
    )


def is_empty_value(text: Column) -> Column:
    """Return whether JSON text is null, false, zero, or an empty string, array or object."""
    return text.rlike(_EMPTY_VALUE)


def field_value(fields: Column, key: str | Column) -> Column:
    """Look up a key in `object_fields` output, returning its last value, or null if absent."""
    reverse_pos = array_position(reverse(fields["keys"]), key).cast("int")
    return get(fields["values"], array_size(fields["keys"]) - reverse_pos)


def missing_fields(keys: Column, required: Sequence[str] = EVENT_FIELDS) -> Column:
    """Return the missing required keys in the given order, or null if `keys` is null."""
    return array_except(lit(list(required)), keys)


def has_fields(fields: Column, required: Sequence[str] = EVENT_FIELDS) -> Column:
    """Return whether `fields` is non-null and has every required key, regardless of value."""
    return array_size(missing_fields(fields["keys"], required)).eqNullSafe(0)


def field_types(payload: Column) -> Column:
    """Return a `(json_key, json_type)` struct per distinct top-level key; null for non-objects."""

    def infer_type(tokens: Column) -> Column:
        type_map = map_from_arrays(lit(list(_TYPES)), lit(list(_TYPES.values())))
        return coalesce(type_map[substring(tokens[0], 1, 1)], lit("number"))

    def build_entries(fields: Column) -> Column:
        def build_entry(key: Column) -> Column:
            return struct(
                key.alias("json_key"), field_value(fields, key).alias("json_type")
            )

        return transform(array_distinct(fields["keys"]), build_entry)

    def infer_member_types(members: Column) -> Column:
        return bind_once(
            _fields(members["key"], transform(members["tokens"], infer_type)),
            build_entries,
        )

    return bind_once(_extract_members(_decode_utf8(payload)), infer_member_types)
