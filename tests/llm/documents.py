"""Helpers for building test documents. All texts, languages and IDs here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdpulse.llm.corpus import SCHEMAS
from crowdpulse.sources.tables import get_table_path

SYLLABLES = {
    "ka": "ka ki ku ta to ni na mo ri sa".split(),
    "gr": "grö schu berg lich zung öst wer keit ach".split(),
    "ou": "ou eau é ment que lle oi vi aux".split(),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    score predicted lang_pred rejected n_words n_hit spans item_ids contaminated licenses secrets
    fingerprint component_id identity leader signals kept stratum cutoffs row length rank offset
    sequence_id number count _record _findings _fresh _identity _place _verdict _lane a.b
""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


LONG_TEXT = generate_text(random.Random(0), 60_000)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "ka", "web", 0),
    (3, " \t\r\n\x0b\x0c", "ka", None, 6),
    (4, "12 + 34 = 46!", None, "web", 13),
    (5, "İSTANBUL \u212aELVIN ß\u00a0É\u2028👍🏽 \x00 <|endoftext|>", "ou", "web", None),
    (6, LONG_TEXT, "ka", "web", len(LONG_TEXT)),
    (7, "x" * 30_000, "gr", "web", 30_000),
    *[(8, generate_text(random.Random(1), 40, "gr"), "gr", "web", 1)] * 3,
    (8, generate_text(random.Random(2), 40, "gr"), "gr", "web", 1),
    (None, generate_text(random.Random(3), 40, "ou"), "ou", "web", 1),
    (-(2**63), generate_text(random.Random(4), 40, "ou"), "ou", "web", 1),
]
EDGE_CASE_TEXTS = [row[1] for row in EDGE_CASE_ROWS]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of up to two partitions. `schema` is a DDL string or corpus table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents that cover edge cases.

    Includes nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names.
    """
    return with_conflicting_columns(create_df(spark, "documents", EDGE_CASE_ROWS))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    rows = pq.read_table(
        get_table_path(data_dir, table_name), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_alphanumeric_words(text: str | None) -> list[str]:
    """Tokenize text into runs of alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lowercased)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")
