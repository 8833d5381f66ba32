"""Test WARC record parsing and revisit resolution. All sites and captures are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from crowdpulse.llm.revisits import resolve_revisits
from crowdpulse.llm.warc import canonical_url, parse_records
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import create_df, with_conflicting_columns
from tests.tables import at

PAGE_URL = "https://site.example/page"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def _record(record_id, url, seconds, status, *headers, body=b"", **overrides):
    http_response = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
    )
    warc_fields = {
        "Type": "revisit" if status == 304 else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": None if seconds is None else f"{at(seconds).isoformat()}Z",
        "Profile": REVISIT_PROFILE if status == 304 else None,
        **overrides,
    }
    lines = [
        f"WARC-{field}: {value}"
        for field, value in warc_fields.items()
        if value is not None
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(http_response)}", "", ""]
    )
    return warc_header.encode() + http_response + b"\r\n\r\n"


def _parse_raw_records(spark, records):
    return parse_records(create_df(spark, "record binary", zip(records)))


def test_parses_valid_records_and_tolerates_malformed_records(spark):
    body = b"\xff\x00\r\n\r\n" * 200_000
    valid_record = _record(
        "a", f"<{PAGE_URL}/é>", 0.5, 200, "X-Note:  one:\r\n\ttwo ", "bare", body=body
    )
    malformed_records = [
        None,
        b"",
        b"\xff\xfe",
        b"WARC/1.0\r\nWARC-Date: soon\r\nContent-Length: x\r\n\r\n",
    ]
    valid_row, truncated_row, *malformed_rows = collect_rows(
        _parse_raw_records(
            spark, [valid_record, valid_record[:-99], *malformed_records]
        )
    )
    headers = [{"name": "X-Note", "value": "one: two"}]
    assert valid_row == (
        "a",
        "response",
        f"{PAGE_URL}/é",
        at(0.5),
        None,
        False,
        200,
        headers,
        body,
    )
    assert truncated_row[5] is True
    assert [row[:5] + row[6:7] for row in malformed_rows] == [(None,) * 6] * len(
        malformed_records
    )


def test_canonical_urls(spark):
    cases = {
        " HTTPS://Site.Example.:443#top": "https://site.example/",
        "http://Ann@site.example:443/A/./b/../%7e%2fc%zz/..": "http://Ann@site.example:443/A/",
        "http://site.example/../%41%2f%c3%a9%/": "http://site.example/A%2F%C3%A9%/",
        "http://[::1]:80/?b=2&utm_source=x&&a=9&b=1&gclid": "http://[::1]/?a=9&b=2&b=1",
        "http://site.example?UTM_medium=x": "http://site.example/",
        **dict.fromkeys([None, "", "/relative", "mailto:ann", "http:///path"]),
    }
    urls_df = create_df(spark, "url string", zip(cases))
    assert_rows(
        urls_df.withColumn("canonical", canonical_url(col("url"))), cases.items()
    )


def test_cache_validators_determine_revisit_outcome(spark):
    strong_etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    other_etag = 'ETag: "2"'
    date = "Last-Modified: Mon"
    later_date = "Last-Modified: Tue"
    cases = [
        ([strong_etag], [strong_etag], "resolved"),
        ([strong_etag, date], [weak_etag, later_date], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([date], [strong_etag, date], "resolved"),
        ([weak_etag], [strong_etag], "validator_mismatch"),
        ([strong_etag, date], [other_etag, date], "validator_mismatch"),
        ([strong_etag, date], [later_date], "validator_mismatch"),
        ([], [strong_etag], "validator_mismatch"),
        ([strong_etag], [], "unverified"),
    ]
    records, expected = [], []
    for i, (source_headers, revisit_headers, outcome) in enumerate(cases):
        records.append(
            _record("full", f"{PAGE_URL}{i}", 0, 200, *source_headers, body=b"page")
        )
        records.append(_record(i, f"{PAGE_URL}{i}", 1, 304, *revisit_headers))
        expected.append((str(i), outcome, None if "mismatch" in outcome else b"page"))
    resolved_df = resolve_revisits(_parse_raw_records(spark, records))
    assert_rows(resolved_df.select("record_id", "outcome", "body"), expected)


def test_updates_only_allowed_headers_and_handles_edge_cases(spark):
    source_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: s",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    records = [
        *[_record(None, PAGE_URL, 0, 200, *source_headers, body=b"page")] * 2,
        _record("error", PAGE_URL, 1, 503, body=b"busy"),
        _record("partial", PAGE_URL, 2, 200, body=b"pa", Truncated="length"),
        _record(
            "digest",
            PAGE_URL,
            3,
            200,
            Type="revisit",
            Profile="identical-payload-digest",
        ),
        _record("simultaneous", PAGE_URL, 9, 200, body=b"new"),
        *[_record("twice", f"{PAGE_URL}#x", 9, 304, *revisit_headers)] * 2,
        _record("no url", None, 9, 304),
        _record("no time", PAGE_URL, None, 304),
        None,
    ]
    parsed_df = with_conflicting_columns(_parse_raw_records(spark, records)).withColumn(
        "source", lit("own")
    )
    merged_headers = [
        ("Content-Length", "4"),
        ("Server", "s"),
        ("SET-COOKIE", "c"),
        ("Age", "3"),
    ]
    expected_headers = [
        {"name": name, "value": value} for name, value in merged_headers
    ]
    assert_rows(
        resolve_revisits(parsed_df).select("record_id", "outcome", "headers", "body"),
        [("twice", "unverified", expected_headers, b"page")] * 2
        + [
            (record_id, "no_earlier_response", None, None)
            for record_id in ("no url", "no time")
        ],
    )
    assert resolve_revisits(_parse_raw_records(spark, [])).collect() == []


@pytest.mark.usefixtures("like_a_large_job")
def test_resolves_to_latest_prior_response_with_skewed_urls(spark):
    rng = random.Random(1)
    urls = [PAGE_URL] * 10 + [f"{PAGE_URL}/{i}" for i in range(20)]
    captures = [
        (
            f"{i:03}",
            rng.choice(urls),
            600 * rng.randrange(150),
            rng.choice([200, 304, 304]),
        )
        for i in range(600)
    ]
    expected = []
    for record_id, url, seconds, status in captures:
        prior_responses = [
            (at(t), rid)
            for rid, u, t, s in captures
            if (u, s) == (url, 200) and t < seconds
        ]
        captured_at, source_id = max(prior_responses, default=(None, None))
        expected += (
            [(record_id, source_id, captured_at, source_id and source_id.encode())]
            if status == 304
            else []
        )
    assert any(isinstance(row[2], datetime) for row in expected)
    records = [_record(*capture, body=capture[0].encode()) for capture in captures]
    resolved_df = resolve_revisits(_parse_raw_records(spark, records))
    assert_rows(
        resolved_df.select("record_id", "source_id", "source_captured_at", "body"),
        expected,
    )
