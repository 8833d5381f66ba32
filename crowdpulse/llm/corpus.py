"""Corpus table schemas and loading, and fold assignment for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from crowdpulse.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `data_dir`; it has at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(get_table_path(data_dir, table))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string modulo `folds` is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
