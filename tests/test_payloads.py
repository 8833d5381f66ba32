"""Tests for strict JSON parsing, event times and encoding. Malformed payloads are synthetic."""

import json
import random
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, inline, isnotnull

from crowdpulse.functions.payloads import field_types
from crowdpulse.operators import events
from crowdpulse.operators.ingest import validate_requests
from crowdpulse.plans.events import encode_events
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.tables import create_table_df

PAYLOAD_KEYS = ["user_id", "emoji_type", "timestamp"]
COMPLETE_PAYLOAD = (
    '{"user_id":"ann","emoji_type":"👍","timestamp":"2025-03-03T19:30:11.549Z"}'
)
INVALID_JSON = object()


def _create_text_df(spark, texts, column_name="request_body"):
    return spark.createDataFrame([(text,) for text in texts], f"{column_name} string")


def _reject_json_constant(constant):
    raise ValueError(constant)


def _parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return INVALID_JSON


def _to_text(value):
    is_string_or_null = value is None or isinstance(value, str)
    return (
        value
        if is_string_or_null
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def _generate_corrupt_payloads(count):
    rng = random.Random(7)
    valid_payloads = [
        COMPLETE_PAYLOAD,
        '{ "timestamp" : null, "user\\u005fid": 7, "emoji_type": [1, {"b": false}], "x": "\\n\\""}',
        '{"user_id":"a","user_id":null,"emoji_type":true,"timestamp":-12}',
        *'[] {} 0 "" [0] null false true "x" 0.0'.split(),
    ]
    fuzz_tokens = [
        *"{}[]\",:\\ \n\t\x00\x0c\xa0\ufeff'/-+.0",
        "]}",
        "},{",
        "NaN",
        "//",
        "null",
        "\\u12",
    ]
    payloads = set()
    for _ in range(count):
        text = rng.choice(valid_payloads)
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
            text = (
                text[:pos]
                + rng.choice(["", *fuzz_tokens])
                + text[pos + rng.randrange(2) :]
            )
        payloads.add(text)
    return sorted(payloads)


def test_validation_checks_only_that_the_keys_are_present(spark):
    cases = {
        COMPLETE_PAYLOAD: ("accepted", []),
        f" \r\n{COMPLETE_PAYLOAD}\t": ("accepted", []),
        '{"timestamp":null,"emoji_type":7,"user_id":[],"extra":1,"extra":2}': (
            "accepted",
            [],
        ),
        '{"User_Id":"ann","emoji_type":"x"}': (
            "missing_fields",
            ["user_id", "timestamp"],
        ),
        f'{{"data":{COMPLETE_PAYLOAD}}}': ("missing_fields", PAYLOAD_KEYS),
        "{}": ("missing_fields", PAYLOAD_KEYS),
        json.dumps(PAYLOAD_KEYS): ("malformed", None),
        COMPLETE_PAYLOAD * 2: ("malformed", None),
        f"{COMPLETE_PAYLOAD},{COMPLETE_PAYLOAD}": ("malformed", None),
        COMPLETE_PAYLOAD + ",{}]}": ("malformed", None),
        COMPLETE_PAYLOAD.replace('"', "'"): ("malformed", None),
        "": ("malformed", None),
        None: ("malformed", None),
    }
    assert_rows(
        validate_requests(_create_text_df(spark, cases)),
        [(body, *expected) for body, expected in cases.items()],
    )


def test_validation_matches_strict_parser_on_corrupt_payloads(spark):
    payloads = [
        text + padding
        for text in _generate_corrupt_payloads(10_000)
        for padding in ("", " " * 999)
    ]
    expected = [
        (
            text,
            (
                [key for key in PAYLOAD_KEYS if key not in value]
                if isinstance(value, dict)
                else None
            ),
        )
        for text, value in zip(payloads, map(_parse_strict_json, payloads), strict=True)
    ]
    assert_rows(
        validate_requests(_create_text_df(spark, payloads)).drop("status"), expected
    )


def test_decoding_matches_strict_parser_on_corrupt_payloads(spark):
    payloads = _generate_corrupt_payloads(20_000)
    decoded_df = events.decode_events(_create_text_df(spark, payloads), "request_body")
    expected = []
    for text in payloads:
        value = _parse_strict_json(text)
        fields = value if isinstance(value, dict) else {}
        expected.append(
            (
                text,
                isinstance(value, dict),
                *(_to_text(fields.get(key)) for key in PAYLOAD_KEYS),
            )
        )
    assert_rows(
        decoded_df.select(
            "request_body", isnotnull("fields"), *events.EVENT_TEXT_COLUMNS
        ),
        expected,
    )


def test_non_string_values_decode_to_compact_json(spark):
    numbers = [1741030453.974, -12345678.0, 1e7, 1e15, 0.0005, 0.00012345, 1.5, 10**30]
    non_strings = [*numbers, numbers, ["👍", "é", {"b": "❤️🔥", "a": None}]]
    strings = ["1.5E9", "Eve", r'["\uD83D\uDC4D"]']
    expected = [
        (json.dumps({"emoji_type": value}, ensure_ascii=ensure_ascii), _to_text(value))
        for value in non_strings + strings
        for ensure_ascii in (True, False)
    ]
    decoded_df = events.decode_events(
        _create_text_df(spark, [body for body, _ in expected]), "request_body"
    )
    assert_rows(decoded_df.select("request_body", "emoji_type"), expected)


def test_decoding_preserves_strings_and_numeric_literals(spark):
    cases = {
        r'{"user_id":"v1.5\u00459"}': "v1.5E9",
        '{"user_id":15000000.5,"note":"1.50000005E7"}': "15000000.5",
        '{"user_id":1e400}': "1e400",
        '{"user_id":-0}': "-0",
        '{"user_id":0.12345678901234567891}': "0.12345678901234567891",
        '{"user_id":0.12345678901234567892}': "0.12345678901234567892",
        r'{"user_id": [1.50, "\u005b \"", {"\ud83d\udc4d" : { }}]}': r'[1.50,"[ \"",{"👍":{}}]',
        f'{{"user_id":{"[" * 3_000}{"]" * 3_000}}}': "[" * 3_000 + "]" * 3_000,
    }
    decoded_df = events.decode_events(_create_text_df(spark, cases), "request_body")
    assert_rows(decoded_df.select("request_body", "user_id"), cases.items())


def test_payload_size_and_nesting_depth_do_not_affect_validity(spark):
    extra_fields = [
        f'"{"k" * 51_000}":"x"',
        f'"big":{"9" * 1_100}',
        f'"deep":{"[" * 998}{"]" * 998}',
        '"deeper":' + '[{"a":' * 20_000 + "0" + "}]" * 20_000,
    ]
    valid_payloads = [f"{{{field},{COMPLETE_PAYLOAD[1:]}" for field in extra_fields]
    malformed_payloads = [
        f"{{{field}{bad_char},{COMPLETE_PAYLOAD[1:]}"
        for field in extra_fields
        for bad_char in '],"'
    ]
    requests_df = _create_text_df(spark, valid_payloads + malformed_payloads)
    expected = [(body, "accepted", "ann") for body in valid_payloads]
    expected += [(body, "malformed", None) for body in malformed_payloads]
    decoded_df = events.decode_events(validate_requests(requests_df), "request_body")
    assert_rows(decoded_df.select("request_body", "status", "user_id"), expected)
    assert_rows(
        events.filter_non_empty_payloads(requests_df, "request_body").select("payload"),
        zip(valid_payloads),
    )


def test_payload_filter_ignores_trailing_whitespace(spark):
    payloads = [text + " " * 1_000 for text in _generate_corrupt_payloads(5_000)]
    filtered_df = events.filter_non_empty_payloads(
        _create_text_df(spark, payloads), "request_body"
    )
    expected = [
        (text,)
        for text in payloads
        if _parse_strict_json(text) is not INVALID_JSON and _parse_strict_json(text)
    ]
    assert_rows(filtered_df.select("payload"), expected)


def test_payload_filter_keeps_only_valid_truthy_json(spark):
    payloads = _generate_corrupt_payloads(20_000)
    filtered_df = events.filter_non_empty_payloads(
        _create_text_df(spark, payloads), "request_body"
    )
    expected = [
        (text,)
        for text in payloads
        if _parse_strict_json(text) is not INVALID_JSON and _parse_strict_json(text)
    ]
    assert_rows(filtered_df.select("payload"), expected)


def test_field_types_match_strict_parser(spark):
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    payloads = _generate_corrupt_payloads(5_000)
    field_types_df = _create_text_df(spark, payloads).select(
        "*", inline(field_types(col("request_body")))
    )
    expected = [
        (text, key, type_names.get(type(value), "number"))
        for text in payloads
        if isinstance(_parse_strict_json(text), dict)
        for key, value in _parse_strict_json(text).items()
    ]
    assert_rows(field_types_df, expected)


def test_long_payloads_are_fully_parsed(spark):
    body = json.dumps({"note": 'ab"\\' * 500_000, **json.loads(COMPLETE_PAYLOAD)})
    requests_df = _create_text_df(spark, [body, body + "x"])
    validated_df = validate_requests(requests_df).select(
        "status", array_size(field_types(col("request_body")))
    )
    assert_rows(validated_df, [("accepted", 4), ("malformed", None)])


def test_event_time_parsing_accepts_only_valid_timestamps(spark):
    valid = {
        "2024-11-19T12:34:56.789Z": (datetime(2024, 11, 19, 12, 34, 56, 789_000), True),
        "2024-11-19T12:34:56.000789": (datetime(2024, 11, 19, 12, 34, 56, 789), False),
        "2024-11-19T12:34:56": (datetime(2024, 11, 19, 12, 34, 56), False),
        "2024-11-19T12:34:56.7+05:30": (
            datetime(2024, 11, 19, 7, 4, 56, 700_000),
            True,
        ),
        "2024-02-29T23:00:00-18:00": (datetime(2024, 3, 1, 17), True),
        "2025-03-09T02:30:00": (datetime(2025, 3, 9, 2, 30), False),
        "1582-10-10T00:00:00-00:00": (datetime(1582, 10, 10), True),
    }
    invalid = [
        "2024-11-19 12:34:56",
        "2024-11-19T12:34",
        "2024-11-19",
        "2024-13-19T12:34:56Z",
        "2025-02-29T12:34:56Z",
        "2024-11-19T24:00:00",
        "2024-11-19T12:34:60",
        "2024-11-19T12:34:56.",
        "2024-11-19T12:34:56.1234567",
        "2024-11-19T12:34:56+18:01",
        "2024-11-19T12:34:56+05:60",
        "2024-11-19T12:34:56+0530",
        "2024-11-19T12:34:56z",
        "2024-11-19T12:34:56\n",
        " 2024-11-19T12:34:56",
        "0000-11-19T12:34:56",
        "1732019696",
        "",
        None,
    ]
    cases = {**valid, **dict.fromkeys(invalid, (None, None))}
    parsed_df = events.with_event_time(_create_text_df(spark, cases, "timestamp_text"))
    assert_rows(parsed_df, [(text, *expected) for text, expected in cases.items()])


_TEXT = st.none() | st.text()


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(_TEXT, _TEXT, st.none() | st.datetimes()), min_size=20, max_size=40
    )
)
def test_encode_decode_round_trip(spark, rows):
    reactions_df = create_table_df(
        spark, "reactions", [(*row, datetime(2025, 1, 1)) for row in rows]
    )
    payloads_df = events.encode_events(reactions_df).select("payload")
    decoded_df = events.with_event_time(
        events.decode_complete_events(payloads_df, "payload")
    )
    assert_rows(decoded_df.select("user_id", "emoji_type", "event_ts"), rows)


def test_encoded_payloads_are_single_line_json_with_expected_keys(spark, awkward_dir):
    rows = collect_rows(encode_events(spark, awkward_dir))
    for *values, payload in rows:
        assert "\n" not in payload
        assert json.loads(payload) == dict(zip(PAYLOAD_KEYS, values, strict=True))
    select_list = "user_id, emoji_type, strftime(timezone('UTC', event_ts), '%Y-%m-%dT%H:%M:%S.%f')"
    assert_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(awkward_dir, f"SELECT {select_list} FROM reactions"),
    )
