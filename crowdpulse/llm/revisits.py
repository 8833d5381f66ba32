"""Resolve not-modified revisit records in a web archive to their source responses.

A crawler that receives "304 Not Modified" stores only that response. The page is recovered from the
latest prior full response for the same URL, provided the validators match. The stored headers are
updated following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from crowdpulse.functions.times import HOUR
from crowdpulse.llm.warc import canonical_url, get_header
from crowdpulse.primitives.columns import bind_once
from crowdpulse.primitives.joins import SkewJoinSalter, lookup_join
from crowdpulse.primitives.running import (
    RunningAggregate,
    latest,
    with_running_aggregates,
)
from crowdpulse.session import materialize

# Connection-specific headers, which are never forwarded.
HOP_BY_HOP_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization"
    " proxy-connection te trailer upgrade"
).split()
# Headers that describe the stored body, which a revisit does not change.
BODY_HEADERS = "content-encoding content-length content-md5 content-range transfer-encoding".split()


def _is_full_response() -> Column:
    is_complete = (col("status") == 200) & ~col("truncated").eqNullSafe(True)
    return (col("record_type") == "response") & is_complete & col("body").isNotNull()


def _is_not_modified() -> Column:
    record_type = col("record_type")
    matches_profile = (record_type == "revisit") & col("profile").contains(
        "server-not-modified"
    )
    return matches_profile | record_type.isin("revisit", "response") & (
        col("status") == 304
    )


def _capture_key() -> Column:
    """Build a response key that tolerates missing or duplicate IDs and breaks timestamp ties."""
    content_hash = xxhash64("url", "captured_at", "headers", "body")
    return struct("record_id", content_hash.alias("content"))


def _find_latest_prior_captures(captures: DataFrame) -> DataFrame:
    """As-of join each revisit's `moment` (URL and timestamp) to its latest prior `source` capture.

    Each URL's history is aggregated to one row per timestamp and partitioned by hour, so
    frequently crawled URLs do not cause task skew.
    """
    history = (
        captures.filter(col("moment.url").isNotNull() & col("moment.at").isNotNull())
        .groupBy("moment.url", "moment.at")
        .agg(
            F.max("capture").alias("capture"), bool_or("is_revisit").alias("revisited")
        )
    )
    source = RunningAggregate(latest, col("capture"), "before")
    return (
        with_running_aggregates(
            materialize(history), ["url"], ["at"], HOUR, source=source
        )
        .filter(col("revisited") & col("source").isNotNull())
        .select(struct("url", "at").alias("moment"), "source")
    )


def check_validators(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return whether a revisit's validators match the stored response, or null if it has none.

    ETags take precedence when both sides have one, and a strong revisit ETag matches only a strong
    stored ETag. Otherwise, `Last-Modified` is compared. Returns false if the revisit has validators
    but none can be compared.
    """
    old_etag = get_header(stored_headers, "etag")
    new_etag = get_header(revisit_headers, "etag")
    old_date = get_header(stored_headers, "last-modified")
    new_date = get_header(revisit_headers, "last-modified")
    return coalesce(
        new_etag.isin(old_etag, concat(lit("W/"), old_etag)),
        new_date == old_date,
        when(coalesce(new_etag, new_date).isNotNull(), False),
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    return bind_once(
        names,
        lambda excluded: F.filter(
            headers, lambda h: ~array_contains(excluded, lower(h["name"]))
        ),
    )


def _end_to_end_headers(headers: Column) -> Column:
    """Drop hop-by-hop headers, including any listed in the `Connection` header."""
    connection_values = F.filter(
        headers, lambda field: lower(field["name"]) == "connection"
    )["value"]
    names = split(
        lower(concat_ws(",", connection_values, lit(",".join(HOP_BY_HOP_HEADERS)))),
        r"\s*,\s*",
    )
    return _drop_headers(coalesce(headers, array()), names)


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert a revisit's end-to-end headers into the stored ones, preserving `BODY_HEADERS`."""

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, lambda field: lower(field["name"]))
        return concat(
            _drop_headers(_end_to_end_headers(stored_headers), updated_names), updates
        )

    return bind_once(
        _drop_headers(_end_to_end_headers(revisit_headers), lit(BODY_HEADERS)),
        apply_updates,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which has the `parse_records` schema.

    The source is the latest complete 200 response for the same canonical URL that is strictly
    earlier than the revisit, with ties broken by the greatest ID. The `outcome` is one of:

    - `resolved`: the validators match.
    - `unverified`: the revisit has no validators.
    - `validator_mismatch`: the validators differ or cannot be compared.
    - `no_earlier_response`: no source exists, or the revisit has no usable URL or timestamp.

    Only the first two get merged `headers` and the `body`. Duplicate revisits produce duplicate
    rows, but duplicate responses do not. Extra columns are ignored. Bodies are shuffled once and
    never materialized.
    """
    micros = unix_micros(col("captured_at").cast("timestamp"))
    revisit = struct("record_id", "url", "captured_at", "headers")
    captures = materialize(
        records.filter(_is_full_response() | _is_not_modified()).select(
            struct(canonical_url(col("url")).alias("url"), micros.alias("at")).alias(
                "moment"
            ),
            when(_is_full_response(), _capture_key()).alias("capture"),
            when(_is_not_modified(), revisit).alias("revisit"),
            _is_not_modified().alias("is_revisit"),
        )
    )
    revisits = captures.filter("is_revisit").select("moment", "revisit")
    matched = materialize(
        lookup_join(revisits, _find_latest_prior_captures(captures), "moment", "left")
    )

    # One response may be the source of most revisits, so salt the join key to avoid skew.
    salter = SkewJoinSalter.measure(matched, "source")
    stored = struct("captured_at", "headers", "body").alias("stored")
    responses = records.filter(_is_full_response()).select(
        _capture_key().alias("source"), stored
    )
    responses = salter.copy(responses).dropDuplicates(["source", "_lane"])
    joined = salter.split(matched).join(
        responses.hint("merge"), ["source", "_lane"], "left"
    )

    stored_headers = col("stored.headers")
    revisit_headers = col("revisit.headers")
    validators_match = check_validators(stored_headers, revisit_headers)
    outcome = (
        when(col("source").isNull(), "no_earlier_response")
        .when(validators_match.isNull(), "unverified")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
    )
    is_usable = col("outcome").isin("resolved", "unverified")
    return joined.withColumn("outcome", outcome).select(
        "revisit.record_id",
        "revisit.url",
        col("moment.url").alias("canonical_url"),
        "revisit.captured_at",
        "outcome",
        col("source.record_id").alias("source_id"),
        col("stored.captured_at").alias("source_captured_at"),
        when(is_usable, merge_headers(stored_headers, revisit_headers)).alias(
            "headers"
        ),
        when(is_usable, col("stored.body")).alias("body"),
    )
