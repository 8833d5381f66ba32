"""Test tool-call linking. All chat turns and tools are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct

from crowdpulse.llm.json_values import canonical, check_schema, parse, iter_violations
from crowdpulse.llm.tool_calls import link_tool_calls
from tests.llm.documents import LONG_TEXT, create_df, with_conflicting_columns

MESSAGES_SCHEMA = """
    conv_id long, turn long, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string
"""
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"terms": {"type": "array", "items": {"type": "integer"}}},
    "required": ["terms"],
    "additionalProperties": False,
}
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def _make_tool_call(call_id, *dependencies, name="add", arguments=None):
    default_arguments = json.dumps(
        {"terms": [{"$result": dependency} for dependency in dependencies]}
    )
    return {
        "id": call_id,
        "name": name,
        "arguments": default_arguments if arguments is None else arguments,
    }


def _link_and_check_tool_calls(spark, rows, task_bytes=0):
    """Return linked rows, asserting that splitting conversations over `task_bytes` gives the same result."""
    messages_df = with_conflicting_columns(
        create_df(spark, MESSAGES_SCHEMA, rows)
    ).withColumn("kind", lit("own"))
    default_rows, distributed_rows = (
        link_tool_calls(messages_df, {"add": ADD_TOOL_SCHEMA}, **options).collect()
        for options in ({}, {"task_bytes": task_bytes})
    )
    for linked_rows in (default_rows, distributed_rows):
        linked_rows.sort(key=lambda row: (row.conv_id or 0, row.position))
    assert default_rows == distributed_rows
    return default_rows


def test_canonical_json():
    text = r'{"b":[1.0,-0.0,1e21,1e20,1E-7,0.000001,4.50], "דּ":1, "😀":"\u001F\ud800é\/", "a":{}}'
    numbers = "1,0,1e+21,100000000000000000000,1e-7,0.000001,4.5"
    expected = f'{{"a":{{}},"b":[{numbers}],"😀":"\\u001f\\ud800é/","דּ":1}}'
    assert canonical(parse(text)) == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(JSON_VALUES)
def test_canonical_json_round_trips_and_ignores_formatting(value):
    assert parse(canonical(value)) == value
    assert canonical(parse(json.dumps(value, indent=1, sort_keys=True))) == canonical(
        value
    )


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        ({"terms": [1, 2.0]}, ADD_TOOL_SCHEMA, []),
        (
            {"terms": [True, 1.5]},
            ADD_TOOL_SCHEMA,
            ["$.terms[0]: type", "$.terms[1]: type"],
        ),
        ({"extra": 1}, ADD_TOOL_SCHEMA, ["$.terms: required", "$.extra: not allowed"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (
            "ab",
            {"maxLength": 1, "pattern": "^b", "minimum": 9},
            ["$: maxLength", "$: pattern"],
        ),
        (5, {"maximum": 5, "exclusiveMaximum": 5}, ["$: exclusiveMaximum"]),
        (True, {"enum": [1, "true"]}, ["$: enum"]),
        (1, {"anyOf": [False, {"const": 1.0}], "oneOf": [True, {}]}, ["$: oneOf"]),
    ],
)
def test_schema_violations(value, schema, expected):
    check_schema(schema)
    assert list(iter_violations(value, schema)) == expected


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        check_schema({"properties": {"a": {"items": {"multipleOf": 2}}}})


def test_links_reused_call_ids_and_out_of_order_results(spark):
    first_call = _make_tool_call("a", arguments=' { "terms" : [ 1.0, 2 ] } ')
    rows = [
        (1, 0, "user", "Add.", None, None),
        (1, 1, "tool", "6", None, "b"),
        *[(1, 2, "assistant", "Sure.", [_make_tool_call("b", "a"), first_call], None)]
        * 2,
        (1, 3, "tool", "3", None, "a"),
        (1, 4, "assistant", "", [_make_tool_call("a", "b")], None),
        (1, 5, "tool", None, None, "a"),
    ]
    linked_rows = _link_and_check_tool_calls(spark, rows)
    call_suffix = '"name":"add","role":"assistant","type":"call"}'
    result_suffix = '"name":"add","role":"tool","type":"result"}'
    assert [row.json for row in linked_rows] == [
        '{"content":"Add.","role":"user","type":"message"}',
        '{"content":"Sure.","role":"assistant","type":"message"}',
        '{"arguments":{"terms":[1,2]},"id":"a",' + call_suffix,
        '{"content":"3","id":"a",' + result_suffix,
        '{"arguments":{"terms":[{"$result":"a"}]},"id":"b",' + call_suffix,
        '{"content":"6","id":"b",' + result_suffix,
        '{"arguments":{"terms":[{"$result":"b"}]},"id":"a",' + call_suffix,
        '{"content":null,"id":"a",' + result_suffix,
    ]
    assert [(row.position, row.problems) for row in linked_rows] == [
        (n, []) for n in range(8)
    ]


def test_reports_errors_without_dropping_invalid_or_edge_case_rows(spark):
    malformed_args = ["{", '{"a":1,"a":2}', "[NaN]", "[" * 100_000]
    calls = [
        _make_tool_call("x", "y"),
        _make_tool_call("y", "x"),
        _make_tool_call("early", "late"),
        None,
        _make_tool_call(None, name=None),
    ]
    calls += [
        _make_tool_call("none", arguments=""),
        *(_make_tool_call("bad", arguments=text) for text in malformed_args),
    ]
    rows = [
        (None, None, None, LONG_TEXT, [], None),
        (None, -1, "assistant", None, calls, None),
        (None, 1, "assistant", None, [_make_tool_call("late")], None),
        (None, 2, "tool", "ok", None, "late"),
        (None, 3, "tool", "?", None, None),
        (7, 0, "tool", "other conversation", None, "x"),
        *[(8, 0, "user", text, None, None) for text in ("tie", "", None)],
    ]
    linked_rows = _link_and_check_tool_calls(spark, rows)
    assert [(row.call_id, row.problems) for row in linked_rows] == [
        ("early", ["unmet dependency", "no result"]),
        (None, ["unknown tool", "no result"]),
        ("none", ["$.terms: required", "no result"]),
        *[("bad", ["malformed arguments", "no result"])] * len(malformed_args),
        *[(call_id, ["circular dependency", "no result"]) for call_id in "xy"],
        *[("late", [])] * 2,
        (None, ["no call"]),
        (None, []),
        ("x", ["no call"]),
        *[(None, [])] * 3,
    ]
    assert [row.position for row in linked_rows] == [*range(13), 0, 0, 1, 2]
    assert json.loads(linked_rows[12].json)["content"] == LONG_TEXT
    assert _link_and_check_tool_calls(spark, []) == []


@pytest.mark.usefixtures("like_a_large_job")
def test_handles_skewed_conversations_with_random_errors(spark):
    rng, rows, call_ids = random.Random(2), [], [None, *"abcde"]
    for _ in range(600):
        calls = [
            _make_tool_call(
                rng.choice(call_ids),
                *rng.sample(call_ids[1:], rng.randrange(3)),
                name=name,
            )
            for name in rng.choices(["add", "add", "other", None], k=rng.randrange(3))
        ]
        conv_id = rng.choice([None, rng.randint(1, 6), rng.randint(7, 80)])
        turn = rng.choice([None, *range(0, 900, 60)])
        text = rng.choice([None, "", "said"])
        role = rng.choice(["user", "assistant", "tool", "tool", None])
        rows += [
            (conv_id, turn, role, text, calls, rng.choice(call_ids))
        ] * rng.randint(1, 2)
    linked_rows = _link_and_check_tool_calls(spark, rows, task_bytes=3_000)
    assert {row.conv_id for row in linked_rows} == {row[0] for row in rows}
    expected_problems = {
        "unknown tool",
        "circular dependency",
        "unmet dependency",
        "no result",
        "no call",
    }
    assert {
        problem for row in linked_rows for problem in row.problems
    } == expected_problems


def test_replaces_invalid_utf8_bytes(spark):
    # This byte is intentionally invalid UTF-8.
    invalid_utf8 = lit(b"\xff").cast("string")
    call = struct(*(invalid_utf8.alias(name) for name in ("id", "name", "arguments")))
    messages_df = create_df(
        spark, MESSAGES_SCHEMA, [(1, 0, "assistant", None, None, None)]
    )
    messages_df = messages_df.withColumns(
        {"text": invalid_utf8, "tool_calls": array(call)}
    )
    parsed_message, parsed_call = (
        json.loads(row.json) for row in link_tool_calls(messages_df, {}).collect()
    )
    assert {
        parsed_message["content"],
        parsed_call["id"],
        parsed_call["name"],
        parsed_call["arguments"],
    } == {"\ufffd"}


@pytest.mark.usefixtures("like_a_large_job")
def test_long_conversation_is_topologically_sorted(spark):
    rng = random.Random(1)
    rows = []
    dependencies_by_call = {}
    for turn in range(0, 3_000, 50):
        calls = []
        for i in range(4):
            dependencies = rng.sample(
                list(dependencies_by_call)[-6:], min(len(dependencies_by_call), 2)
            )
            dependencies_by_call[call_id := f"{turn}-{i}"] = dependencies
            calls.append(_make_tool_call(call_id, *dependencies))
            rows.append((1, rng.randrange(3_000), "tool", call_id, None, call_id))
        rows.append((1, turn, "assistant", None, rng.sample(calls, 4), None))
    linked_rows = _link_and_check_tool_calls(spark, rows)
    positions = {(row.kind, row.call_id): row.position for row in linked_rows}
    assert [(row.position, row.problems) for row in linked_rows] == [
        (n, []) for n in range(480)
    ]
    for call_id, dependencies in dependencies_by_call.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency] < positions["call", call_id]
            for dependency in dependencies
        )
