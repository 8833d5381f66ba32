"""Test quality metrics against a Python reference, and the cutoffs' false rejection bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct

from crowdpulse.llm.quality import (
    RULES,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    measure_quality,
)
from crowdpulse.llm.queries import quality_verdicts
from crowdpulse.session import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    split_on_whitespace,
    stored,
    create_df,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _compute_base_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def _create_holdout_set(spark, rows):
    """Build metrics and labels DataFrames from `(lang, symbols, quality, text_hash)` rows."""
    schema = "doc_id long, lang string, symbols int, quality int, text_hash long"
    labeled_df = create_df(
        spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    signals = struct("symbols", *(lit(0).alias(rule) for rule in RULES[1:]))
    return (
        labeled_df.withColumns({"signals": signals, "base_failed": lit(False)}),
        labeled_df,
    )


def test_metrics_match_reference_on_random_texts(spark):
    rng, words = random.Random(1), ["a", "a", "a", "👍#", "<É>"]
    separators = [*"     \n\n\t\r\x0b\x0c", "\u00a0", "\x1c", "\u2028", " \n \n"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n % 90))
        for n in range(400)
    ]
    metrics_df = measure_quality(documents(spark, texts))
    assert_rows(
        metrics_df.select("text", *BASE_METRIC_COLUMNS),
        [(text, *_compute_base_metrics(text)) for text in texts],
    )


def test_base_rule_boundaries_and_signal_values(spark):
    def build_text(passage_length, n_unique_words):
        passage = [f"r{n}" for n in range(passage_length)]
        return " ".join([*passage, *(f"w{n}" for n in range(n_unique_words)), *passage])

    texts = [
        build_text(0, 19),
        build_text(0, 20),
        build_text(15, 70),
        build_text(15, 69),
        "AB AB c#\nd\nd",
    ]
    rows = sorted(measure_quality(documents(spark, texts)).collect())
    assert [row.base_failed for row in rows] == [True, False, False, True, True]
    assert tuple(rows[-1].signals) == (200, 333, 500, 125, 400)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 100), (40, 1_000), (100, 20_000), (5, 5)]
    probability = Fraction(1, 20)
    cases_df = create_df(spark, "k long, n long", cases)
    for k, n, actual in collect_rows(
        cases_df.withColumn("p", binomial_cdf(col("k"), col("n"), 0.05))
    ):
        expected = (
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) * probability**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9, abs=0)


def test_stratum_requires_enough_distinct_good_texts_after_bonferroni_correction(spark):
    # Each of the four strata gets alpha = 0.0125, and 0.95 ** 86 < 0.0125 < 0.95 ** 85.
    good_hashes_by_lang = {
        None: range(86),
        "enough": range(86),
        "too few": range(85),
        "copies": [0] * 500,
    }
    rows = [
        (lang, 10, 1, text_hash)
        for lang, hashes in good_hashes_by_lang.items()
        for text_hash in hashes
    ]
    metrics_df, labels_df = _create_holdout_set(
        spark, rows + [(lang, 605, 0, -1) for lang in good_hashes_by_lang]
    )
    cutoffs_df = materialize(calibrate_cutoffs(metrics_df, labels_df))
    assert_rows(
        cutoffs_df.select(
            "cutoffs.symbols", "good_texts", "good_rejected", "bad_rejected", "p_value"
        ),
        [(600, 86, 0, 1, 0.95**86)] * 2,
    )
    rejected_df = apply_cutoffs(metrics_df, cutoffs_df).where(~col("kept"))
    expected = [(None, ["symbols"]), ("enough", ["symbols"])]
    assert_rows(rejected_df.select("lang", "failed_rules"), expected)


@pytest.mark.usefixtures("like_a_large_job")
def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    rng = random.Random(2)
    signal_ranges = {1: (0, 500), 0: (300, 600), None: (0, 500)}
    rows = [
        (f"stratum {i % 20}", rng.randrange(*signal_ranges[quality]), quality, i)
        for i, quality in enumerate(rng.choices([1, 0, None], [4, 4, 1], k=27_000))
    ]
    cutoffs = collect_rows(
        calibrate_cutoffs(*_create_holdout_set(spark, rows)).select("cutoffs.symbols")
    )
    true_risks = [(499 - cutoff) / 500 for (cutoff,) in cutoffs]
    assert (
        len(true_risks) == 20
        and 0.01 < sum(true_risks) / 20
        and max(true_risks) <= 0.05
    )


def test_handles_edge_cases_and_computes_metrics_without_udf_or_shuffle(spark, capsys):
    metrics_df = materialize(measure_quality(create_edge_case_documents(spark)))
    labels_df = create_df(
        spark, "labels", [(8, 1, 0), (8, 0, 0), (None, 1, 0), (6, None, None)]
    )
    result_df = apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels_df))
    expected = [
        (
            row[0],
            *(base_metrics := _compute_base_metrics(row[1])),
            not base_metrics[-1],
            "own",
        )
        for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        result_df.select("doc_id", *BASE_METRIC_COLUMNS, "kept", "stratum"), expected
    )

    empty_df = measure_quality(create_df(spark, "documents", []))
    assert (
        apply_cutoffs(
            empty_df, calibrate_cutoffs(empty_df, labels_df.limit(0))
        ).collect()
        == []
    )
    measure_quality(create_edge_case_documents(spark)).explain()
    assert not re.search("Python|Pandas|Exchange", capsys.readouterr().out)


def test_quality_verdicts_on_stored_documents(spark, data_dir):
    rows = quality_verdicts(spark, data_dir).collect()
    texts = stored(data_dir, "documents", "doc_id", "text")
    assert_rows(
        [row[:7] for row in rows],
        [(doc_id, *_compute_base_metrics(text)) for doc_id, text in texts],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    rejected_by_label = Counter(
        labels.get(row.doc_id) for row in rows if not row.kept | row.base_failed
    )
    assert rejected_by_label[0] > 10 and rejected_by_label[1] <= 2
