"""Column expressions for parsing WARC records (ISO 28500) and canonicalizing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from crowdpulse.functions.times import names_zone
from crowdpulse.primitives.columns import bind_once, with_column_once

_BLANK_LINE = "\r\n\r\n"
_VALUE = r"[ \t]*+((?:[^\r\n]*[^\s])?)"
_HEADER = rf"\n([^:\s]++)[ \t]*:{_VALUE}"
# Capture groups, in order: scheme, user info, host, port, path and query.
_URL = r"(?s)^([A-Za-z][\w+.-]*)://([^/?]*@)?([^/?]*?)\.?(?::(\d*))?(/[^?]*)?(\?.*)?\z"
# Query parameters that track the traffic source and do not identify the resource.
_TRACKING_PARAM = r"^(?i:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"
_UNRESERVED = string.ascii_letters + string.digits + "-._~"


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is missing. `name` must be lowercase."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line. Spark searches without decoding the body."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_body(
    header_col: str, message: Column, length: Column | None = None
) -> Column:
    return substr(message, octet_length(header_col) + len(_BLANK_LINE) + 1, length)


def _unfold_headers(header_col: str) -> Column:
    is_folded = col(header_col).contains("\n ") | col(header_col).contains("\n\t")
    return when(is_folded, regexp_replace(header_col, r"\r\n[ \t]+", " ")).otherwise(
        col(header_col)
    )


def parse_records(raw_records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse a binary column of uncompressed WARC records, returning one row per record.

    The output has `record_id`, `record_type`, `url`, `captured_at`, `profile`, `truncated`, and
    the HTTP message's `status`, `headers` (`name` and `value`, in order) and `body`. Missing or
    malformed fields are null. A record shorter than its declared length is marked `truncated`.
    """

    def get_warc_field(name: str) -> Column:
        value = regexp_extract("fields", rf"\n(?i:{name}):{_VALUE}", 1)
        return nullif(value, lit(""))

    record = col("record")
    block = col("block")
    declared_length = col("declared")
    parts = (
        raw_records.select(col(record_col).alias("record"))
        .withColumn("warc_head", _extract_header_block(record))
        .withColumn("fields", _unfold_headers("warc_head"))
        .withColumn("declared", get_warc_field("content-length").try_cast("int"))
        .withColumn(
            "block",
            _extract_body(
                "warc_head", record, coalesce(declared_length, F.length(record))
            ),
        )
        .withColumn("http_head", _extract_header_block(block))
        .withColumns(
            {"lines": _unfold_headers("http_head"), "date": get_warc_field("warc-date")}
        )
    )
    zoned_datetime = when(
        col("date").contains("T") & names_zone(col("date")), col("date")
    )
    is_incomplete = (declared_length > F.length(block)).eqNullSafe(True)
    names, values = (
        regexp_extract_all("lines", lit(_HEADER), group) for group in (1, 2)
    )
    parsed = struct(
        get_warc_field("warc-record-id").alias("record_id"),
        lower(get_warc_field("warc-type")).alias("record_type"),
        btrim(get_warc_field("warc-target-uri"), lit("<>")).alias("url"),
        zoned_datetime.try_cast("timestamp").alias("captured_at"),
        get_warc_field("warc-profile").alias("profile"),
        (get_warc_field("warc-truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        regexp_extract("lines", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        arrays_zip(names.alias("name"), values.alias("value")).alias("headers"),
        _extract_body("http_head", block).alias("body"),
    )
    return with_column_once(parts, "parsed", parsed).select("parsed.*")


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""
    unreserved_codes = [f"{ord(character):02X}" for character in _UNRESERVED]

    def normalize_escape(part: Column) -> Column:
        code = upper(regexp_extract(part, "^%([0-9A-Fa-f]{2})", 1))
        escape = when(code.isin(unreserved_codes), unhex(code).cast("string"))
        escape = escape.otherwise(concat(lit("%"), code))
        return when(code == "", part).otherwise(concat(escape, substr(part, lit(4))))

    normalized = array_join(transform(split(text, "(?=%)"), normalize_escape), "")
    return when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        dot_cases = when(segment == ".", acc).when(segment == "..", parent)
        return dot_cases.otherwise(array_append(acc, segment))

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )
    return when(path.contains("/."), resolved).otherwise(path)


def _normalize_query(query: Column) -> Column:
    """Drop tracking parameters and sort the rest by name, keeping the `?` only if any remain."""

    def with_sort_key(parameter: Column, index: Column) -> Column:
        return struct(
            substring_index(parameter, "=", 1), index, parameter.alias("whole")
        )

    parameters = F.filter(
        split(_normalize_percent_encoding(substr(query, lit(2))), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM),
    )
    sorted_query = array_join(
        sort_array(transform(parameters, with_sort_key))["whole"], "&"
    )
    return when(query == "", "").otherwise(regexp_replace(sorted_query, "^(?=.)", "?"))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Scheme and host case, default ports, percent-encoding and dot segments are normalized per
    RFC 3986. The fragment and tracking parameters are removed, and the other parameters are sorted
    by name. Schemes, subdomains and trailing slashes are kept, as they can identify other pages.
    """

    def build_url(parts: Column) -> Column:
        scheme, user_info, host, port, path, query = (
            parts[index] for index in range(6)
        )
        is_default_port = concat(lower(scheme), lit(":"), port).isin(
            "http:80", "https:443"
        )
        normalized_url = concat(
            lower(scheme),
            lit("://"),
            user_info,
            lower(host),
            when((port == "") | is_default_port, "").otherwise(concat(lit(":"), port)),
            when(path == "", "/").otherwise(
                bind_once(_normalize_percent_encoding(path), _remove_dot_segments)
            ),
            _normalize_query(query),
        )
        return when(get(parts, 2) != "", normalized_url)

    # With the fragment removed, `#` is a safe delimiter, so one regex match extracts all parts.
    without_fragment = substring_index(trim(url), "#", 1)
    return bind_once(
        split(regexp_replace(without_fragment, _URL, "$1#$2#$3#$4#$5#$6"), "#"),
        build_url,
    )
