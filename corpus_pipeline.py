"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. Null ids and duplicate rows are treated as ordinary
documents, and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from crowdpulse.llm.corpus import read_corpus
from crowdpulse.llm.decontamination import decontaminate
from crowdpulse.llm.language import filter_identified, train_language_model
from crowdpulse.llm.packing import pack
from crowdpulse.llm.secret_scan import redact_secrets
from crowdpulse.llm.simhash import drop_near_duplicates
from crowdpulse.llm.tokens import tokenize_documents, tokenizer_file
from crowdpulse.session import build_session, new_work_dir


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, since `text` may have been modified."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop null, letterless or low-confidence texts."""
    return filter_identified(docs, train_language_model(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip the overlap from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys and passwords with a placeholder, without dropping any documents."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a 2048-token sequence."""
    return pack(
        tokenize_documents(docs, tokenizer_file(), max_tokens=2048), capacity=2048
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)
