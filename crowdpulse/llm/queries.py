"""Named queries that each apply one operator to the full `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from crowdpulse.llm.corpus import in_fold, read_corpus
from crowdpulse.llm.decontamination import find_contamination
from crowdpulse.llm.language import identify_language, train_language_model
from crowdpulse.llm.license_templates import LICENSE_NAMES
from crowdpulse.llm.licenses import scan_licenses
from crowdpulse.llm.packing import pack
from crowdpulse.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from crowdpulse.llm.secret_scan import KINDS, SECRET_PATTERNS, scan_secrets
from crowdpulse.llm.simhash import find_near_duplicate_groups
from crowdpulse.llm.tokens import tokenize_documents, tokenizer_file
from crowdpulse.llm.toxicity import score_toxicity, train_toxicity
from crowdpulse.session import materialize


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the labels out of training."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = in_fold(2, folds=4)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses and locate mentions of the MIT, Apache and GPL names."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    name_matches = F.filter(
        "licenses", lambda match: match["template"] < len(LICENSE_NAMES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["first_word"]).cast("long").alias("first_word"),
        array_max(name_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark passages and summarize the matched items."""
    docs, items = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the cutoffs calibrated for its language."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    metrics = materialize(
        measure_quality(docs.select("doc_id", "lang", "text")).drop("text")
    )
    evaluated = apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels))
    formatted = evaluated.withColumn("failed_rules", array_join("failed_rules", ","))
    return formatted.drop("lang", "signals", "text_hash")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold(1, folds=3)
    identified = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return identified.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of keys and passwords in each document without exposing their values.

    An assignment's span covers the full match, from the name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        name = concat_ws(":", span["kind"], span["match_start"], span["end"])
        rank = array_position(lit(list(KINDS)), span["kind"])
        return struct(
            span["match_start"].alias("start"), rank.alias("rank"), name.alias("name")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["name"], ",")

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack all documents into 2048-token sequences, with a checksum per piece."""
    pieces = tokenize_documents(
        read_corpus(spark, data_dir, "documents"), tokenizer_file()
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
