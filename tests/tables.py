"""Test table builders. All ids, payloads and malformed strings here are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crowdpulse.sources.tables import SCHEMAS, get_table_path

# Two minutes before midnight UTC, so that short histories cross hour and day boundaries.
START = datetime(2025, 3, 8, 23, 58)

PALETTE = ["👍", "❤️", "🔥"]
CLUSTERS = [("cluster_0", 9000), ("cluster_1", 9001), ("cluster_2", 9002)]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "long": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# "ｚ" sorts before "🌟" by code point, but after it in UTF-16.
_USERS = ["guest"] * 6 + [
    "ann",
    "Ann",
    "ann ",
    "",
    " ",
    None,
    "ｚ",
    "🌟",
    'q"\\\n%s',
    "unknown_user",
]
_EMOJIS = PALETTE * 3 + ["❤", "👍🏽", " 🔥", "🔥🔥", "", None, "ｚ"]
_PATHS = [
    "/cluster_1",
    "/cluster_2",
    "//cluster_2/x/",
    "/Cluster_1",
    "/cluster_1?a",
    "/",
    "",
    None,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "false",
    "true",
    "-0",
    "0.0",
    "17",
    '""',
    '"0"',
    "[ ]",
    "[0]",
    "{ }",
    '["user_id","emoji_type","timestamp"]',
    '{"user_id":"ann","emoji_type":"👍"}',
    '{"emoji_type":"🔥","timestamp":"2025-03-08T23:59:00Z"}',
    '{"User_Id":"ann","emoji_type":"👍","timestamp ":"2025-03-08T23:59:00Z"}',
    '{"data":{"user_id":"ann","emoji_type":"👍","timestamp":"2025-03-08T23:59:00Z"}}',
    '{"user_id":"ann","emoji_type":"👍","timestamp":"2025-03-08T23:59:00Z",}',
    '{"user_id":"ann","emoji_type":NaN,"timestamp":"2025-03-08T23:59:00Z"}',
    '{"user_id":"ann","emoji_type":"👍","timestamp":"2025-03-08T23:59:00Z"}{}',
    "{'user_id':'ann','emoji_type':'👍','timestamp':'2025-03-08T23:59:00Z'}",
    '{"user_id":"ann","emoji_type":"👍","timestamp":"2025-03-08T23:59:00Z","emoji_type":null}',
    '{"user_id":"ann","emoji_ty',
]


def at(seconds: float) -> datetime:
    """Return `START` plus `seconds` as a naive UTC datetime."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows` using the named table's schema."""
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from `rows` using the named table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows_by_table.get(table_name, [])),
            get_table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def append_stream_file(
    source_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    filename = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), source_dir / f".{filename}")
    (source_dir / f".{filename}").rename(source_dir / filename)


def event(user_id: object, emoji_type: object, seconds: float) -> str:
    """Build the JSON payload of a reaction."""
    return json.dumps(
        {
            "user_id": user_id,
            "emoji_type": emoji_type,
            "timestamp": at(seconds).isoformat(),
        }
    )


def record(
    offset: int, payload: str | bytes | None, seconds: float, partition: int = 0
) -> tuple:
    """Build a `topic_records` row."""
    value = payload.encode() if isinstance(payload, str) else payload
    return (offset, partition, "emoji_topic", None, value, at(seconds), 0)


def _generate_offset_seconds(rng: random.Random) -> float:
    """Return a random offset from `START` in seconds, mostly on a coarse grid or a microsecond off."""
    base_offset = rng.choice([0, 0, 100, 100, 260, 86_400, 3 * 86_400])
    jitter = rng.choice(
        [0, 0, 0, 0, 1e-6, -1e-6, 0.5, 1, 2, rng.randrange(5_000) / 1_000]
    )
    return base_offset + 10 * rng.choice([0, 1, 2, 4, 7]) + jitter


def _generate_interval(rng: random.Random) -> tuple[datetime, datetime | None]:
    start = _generate_offset_seconds(rng)
    duration = rng.choice([0, -10, 1e-6, 1, 10, 10, 20, 20, 30, 30, 60, 200, 90_000])
    return at(start), None if rng.random() < 0.03 else at(start + duration)


def _generate_reactions(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        user = rng.choice(_USERS)
        arrival = _generate_offset_seconds(rng)
        clock_skew = rng.choice(
            [0, 0, 0, -1, -2, 60, 60.000001, -130, -86_400, -1.8e9, 2e8]
        )
        clock_skew = {"ann": 19_800, "Ann": -900, "ｚ": 900}.get(user, clock_skew)
        event_ts = None if rng.random() < 0.05 else at(arrival + clock_skew)
        rows += [(user, rng.choice(_EMOJIS), event_ts, at(arrival))] * rng.choice(
            [1, 1, 1, 2, 7]
        )
    # One window exceeds the scaling threshold after midnight, and another ends exactly at it.
    rows += [("flood", "🔥", at(110), at(118.2 + i // 3 * 0.006)) for i in range(1_200)]
    rows += [("flood", None, at(1_000 + i // 100), at(1_000)) for i in range(1_000)]
    for pair_index in range(12):
        timestamps = [at(2_000 + 3 * pair_index + i) for i in range(3)]
        rows += [
            (f"bot{7 * n % 13}", "👍", ts, ts)
            for ts in timestamps
            for n in (pair_index, pair_index + 1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_payload(rng: random.Random, seconds: float) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(_MALFORMED_PAYLOADS)
    ts = at(seconds).isoformat()
    valid_timestamps = [
        ts,
        ts + "Z",
        ts + "Z",
        ts + "+05:30",
        ts + "-18:00",
        "1969-12-31T23:59:59.5",
    ]
    invalid_timestamps = [
        ts + "+18:01",
        ts + " ",
        "2025-02-30T00:00:00",
        "2025-03-08",
        1741030453,
        None,
    ]
    body = {
        "user_id": rng.choice([*_USERS, 40_000]),
        "emoji_type": rng.choice([*_EMOJIS, 7, "7", True, [3], {"a": 1}]),
        "timestamp": rng.choice(valid_timestamps * 3 + invalid_timestamps),
        **rng.choice(
            [{}, {}, {"zoom": 1.25}, {"app.lang": None}, {"": ["x"]}, {"zoom": "1"}]
        ),
    }
    return json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_requests_and_records(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    requests = []
    published = [(b'{"user_id":"\xff"}', 0.0), (b"\xc3(", 10.0)]
    for _ in range(300):
        seconds = _generate_offset_seconds(rng)
        body = _generate_payload(rng, seconds)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            requests.append((at(seconds + rng.choice([0, 0, 1])), body))
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            published.append(
                (body, seconds + rng.choice([0, 0, 0.5, 10, 60, 60.000001, -1]))
            )
    offsets = rng.sample(range(2**18 - 400, 2**18 + 400), len(published))
    return (
        [(request_id, *request) for request_id, request in enumerate(requests)],
        [
            record(offset, body, seconds, partition=rng.choice([0, 0, 0, 5]))
            for offset, (body, seconds) in zip(offsets, published, strict=True)
        ],
    )


def _generate_connection_log(rng: random.Random) -> list[tuple]:
    rows = []
    for connection_id in range(80, 160):
        for seq in range(rng.randrange(5)):
            kind = rng.choice(
                ["connect", "connect", "disconnect", "send_failed", "Connect"]
            )
            user_and_path = (
                (rng.choice(_USERS), rng.choice(_PATHS))
                if kind == "connect"
                else (None, None)
            )
            reason = (
                rng.choice(["timeout", "closed", None])
                if kind == "send_failed"
                else None
            )
            logged_at = at(rng.choice([0, 10, 10, 100]))
            rows += [
                (connection_id, seq, kind, logged_at, *user_and_path, reason)
            ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, covering each kind of data quality issue it can contain."""
    rng = random.Random(seed)
    submissions, records = _generate_requests_and_records(rng)
    feeds = [
        (
            feed_id,
            rng.choice([*_USERS, f"u{feed_id}"]),
            rng.choice([None, None, "", "cluster_2"]),
        )
        + _generate_interval(rng)
        for feed_id in range(60)
    ]
    return {
        "reactions": _generate_reactions(rng),
        "submissions": submissions,
        "topic_records": records,
        "subscriptions": [
            (
                connection_id,
                rng.choice(_USERS),
                rng.choice(_PATHS),
                *_generate_interval(rng),
            )
            for connection_id in range(120)
        ],
        "monitor_subscriptions": [
            (
                connection_id,
                rng.choice(["wall", "desk", ""]),
                rng.choice(_PATHS),
                *_generate_interval(rng),
            )
            for connection_id in range(15)
        ],
        "connection_log": _generate_connection_log(rng),
        "feed_requests": feeds + feeds[:9],
        "sender_labels": [
            ("bot0", True),
            ("bot3", True),
            ("bot1", False),
            ("ann", False),
            ("x", True),
        ],
        "consumer_runs": [
            (1, at(10), at(40)),
            (2, at(40), at(110)),
            (3, at(100), at(120)),
            (4, at(280), at(270)),
            (5, at(86_420), None),
        ],
        "fanout_clusters": CLUSTERS,
        "emoji_palette": [(emoji, "a button") for emoji in PALETTE],
    }
