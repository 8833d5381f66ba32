"""Quality filtering with a bounded false rejection rate, using only DataFrame functions.

Implements "Learn then Test" (Angelopoulos et al., 2021). For each stratum, such as a language,
increasingly strict cutoff levels covering all rules are derived from the unlabelled corpus. Each
level is then tested on the labelled holdout with an exact binomial bound on the fraction of good
documents it rejects. Fixed-sequence testing across levels and a Bonferroni correction across strata
make the bound hold for all strata simultaneously, whichever passing level is selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    max_by,
    median,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from crowdpulse.llm.columns import (
    index_range,
    unique_column_name,
    flatten_struct,
    total,
    with_struct_fields,
)
from crowdpulse.llm.text import WHITESPACE_DELIMITED_WORD, sanitize_text, words
from crowdpulse.primitives.columns import bind_once
from crowdpulse.primitives.joins import lookup_join
from crowdpulse.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule has a signal measured in thousandths; higher values mean lower quality.
RULES = ("symbols", "duplicate_lines", "capitals", "non_letters", "stutter")
_SIGNAL_SCALE = 1000
# Level 0 sets each cutoff to the stratum's median signal; the last level rejects nothing.
_NUM_CUTOFF_LEVELS = 100


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts with none."""

    def ngram_at(start: Column) -> Column:
        return array_join(F.slice(text_words, start + 1, REPEAT_WINDOW), " ")

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, i + step)["text"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("text"), i.alias("start"))
        )
        repeats = bind_once(
            bind_once(sort_array(indexed), find_repeat_starts), count_covered_words
        )
        return when(_count_duplicates(ngrams) > 0, repeats).otherwise(0)

    starts = index_range(size(text_words) - REPEAT_WINDOW + 1)
    return bind_once(transform(starts, ngram_at), count_repeats)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_characters(text: Column, exclude_pattern: str) -> Column:
    return length(regexp_replace(text, f"{exclude_pattern}+", ""))


def _compute_text_counts(text: Column, text_words: Column, lines: Column) -> Column:
    joined_words = array_join(text_words, "")
    consecutive_repeats = F.filter(
        text_words, lambda word, i: word == get(text_words, i - 1)
    )
    counts = {
        "n_words": size(text_words),
        "word_chars": length(joined_words),
        "n_symbols": _count_characters(text, "[^#*$%&|<>]"),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_words(text_words),
        "n_lines": size(lines),
        "n_capitals": _count_characters(text, r"\P{Lu}"),
        "n_non_letters": _count_characters(text, r"[\p{L}\p{M}\s]"),
        "n_echoes": size(consecutive_repeats),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _compute_metrics(counts: Column) -> Column:
    def scaled_ratio(numerator: str, denominator: str) -> Column:
        ratio = zeroifnull(
            try_divide(_SIGNAL_SCALE * counts[numerator], counts[denominator])
        )
        return least(floor(ratio), lit(_SIGNAL_SCALE)).cast("int")

    signals = struct(
        scaled_ratio("n_symbols", "n_words").alias("symbols"),
        scaled_ratio("n_dup_lines", "n_lines").alias("duplicate_lines"),
        scaled_ratio("n_capitals", "word_chars").alias("capitals"),
        scaled_ratio("n_non_letters", "word_chars").alias("non_letters"),
        scaled_ratio("n_echoes", "n_words").alias("stutter"),
    )
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    output_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return struct(
        *(counts[name].alias(name) for name in output_fields),
        ((counts["n_words"] < MIN_WORDS) | is_repetitive).alias("base_failed"),
        signals.alias("signals"),
        xxhash64("text").alias("text_hash"),
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add quality metrics for the full `text`, splitting words on ASCII whitespace.

    The added columns are:

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of `#*$%&|<>` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by repeated 8-grams.
    - `base_failed`: whether the text has fewer than 20 words or over 30% repeated words.
    - `signals`: one signal for each of the `RULES`.
    - `text_hash`: hash of the text.

    Null or empty texts have zero counts and fail the base rules. Preserves all rows, requires no
    shuffle, and overwrites existing columns with the same names.
    """

    def compute_counts(text: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WHITESPACE_DELIMITED_WORD)
        )
        tokenized = struct(
            words(text, WHITESPACE_DELIMITED_WORD).alias("words"), lines.alias("lines")
        )
        return bind_once(
            tokenized,
            lambda parts: _compute_text_counts(text, parts["words"], parts["lines"]),
        )

    return with_struct_fields(
        docs,
        bind_once(bind_once(sanitize_text("text"), compute_counts), _compute_metrics),
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial probability P(X <= `successes`), summing in log space."""

    def make_state(log_term: Column, log_sum: Column) -> Column:
        return struct(log_term.alias("term"), log_sum.alias("sum"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log(
            (trials - k) / (k + 1) * probability / (1 - probability)
        )
        log_max = greatest(acc["sum"], log_term)
        log_diff = F.abs(acc["sum"] - log_term)
        return make_state(log_term, log_max + log1p(exp(-log_diff)))

    log_prob_zero = trials * log1p(lit(-probability))
    state = aggregate(
        index_range(successes), make_state(log_prob_zero, log_prob_zero), add_term
    )
    return least(exp(state["sum"]), lit(1.0))


def _stratum_key(strata: Sequence[str]) -> Column:
    """Build a single null-safe join key from the `strata` columns."""
    return to_json(struct(*strata)).alias("stratum")


def _count_rejections_by_level(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good holdout texts and rejected good and bad texts per stratum and cutoff level."""
    joined = lookup_join(metrics, labels, "doc_id", "left")
    # Signals have only 1001 possible values, so an exact median is a bounded, map-side aggregate.
    medians = [floor(median(f"signals.{rule}")).alias(rule) for rule in RULES]
    unlabelled = joined.filter(col("good").isNull())
    min_cutoffs = unlabelled.groupBy("stratum").agg(struct(*medians).alias("floors"))
    # Duplicate texts are not independent samples, so count each distinct text as one trial.
    holdout = joined.filter(col("good").isNotNull()).drop("doc_id").distinct()

    def min_cutoff(rule: str) -> Column:
        return zeroifnull(col("floors")[rule])

    def min_passing_level(rule: str) -> Column:
        excess = _NUM_CUTOFF_LEVELS * (col("signals")[rule] - min_cutoff(rule))
        return ceil(try_divide(excess, _SIGNAL_SCALE - min_cutoff(rule)))

    level_counts = (
        lookup_join(holdout, min_cutoffs, "stratum", "left")
        .groupBy(
            "stratum",
            "floors",
            greatest(*map(min_passing_level, RULES), lit(0)).alias("need"),
        )
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    level = col("rung")
    rejected = (col("need") > level).cast("int")
    cutoffs = [
        (
            min_cutoff(r)
            + floor((_SIGNAL_SCALE - min_cutoff(r)) * level / _NUM_CUTOFF_LEVELS)
        ).alias(r)
        for r in RULES
    ]
    return (
        level_counts.withColumn(
            "rung", explode(index_range(lit(_NUM_CUTOFF_LEVELS + 1)))
        )
        .groupBy("stratum", "rung", struct(*cutoffs).alias("cutoffs"))
        .agg(
            F.sum("good").alias("good_texts"),
            F.sum(col("good") * rejected).alias("good_rejected"),
            F.sum(col("bad") * rejected).alias("bad_rejected"),
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return `cutoffs` and test statistics for each `stratum` with enough labels to calibrate.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Nulls are ignored, and conflicting
    labels resolve to good. With probability at least 1 - `error_probability`, no stratum's cutoffs
    reject more than `max_false_rejection` of the good texts that pass the base rules. Among levels
    that pass the test, selects the one with the fewest holdout errors, breaking ties in favor of
    the most lenient. `metrics` is read several times, so materialize it first.
    """
    passing = metrics.filter(~col("base_failed"))
    is_good = F.max(col("quality").try_cast("int") == 1).alias("good")
    level_stats = materialize(
        _count_rejections_by_level(
            passing.select("doc_id", _stratum_key(strata), "signals", "text_hash"),
            labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(is_good),
        )
    )
    alpha = error_probability / max(level_stats.filter("rung = 0").count(), 1)

    false_rejections = col("good_rejected")
    trials = col("good_texts")
    below_limit = false_rejections < max_false_rejection * trials
    p_value = when(
        below_limit, binomial_cdf(false_rejections, trials, max_false_rejection)
    ).otherwise(1.0)
    most_lenient_first = Window.partitionBy("stratum").orderBy(desc("rung"))
    ranking_key = struct(col("bad_rejected") - false_rejections, "rung")
    calibration = struct(
        "cutoffs", "good_texts", "good_rejected", "bad_rejected", "p_value"
    )
    return (
        level_stats.withColumn("p_value", F.max(p_value).over(most_lenient_first))
        .filter(col("p_value") <= alpha)
        .groupBy("stratum")
        .agg(max_by(calibration, ranking_key).alias("best"))
        .select("stratum", "best.*")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Add `kept` and `failed_rules`, the rules whose signal exceeds the stratum's cutoff.

    A document is kept if it passes the base rules and all cutoffs. Strata without calibrated
    cutoffs use only the base rules. Overwrites existing columns with the same names.
    """
    keyed = metrics.select(struct("*").alias("row"), _stratum_key(strata))
    joined = lookup_join(keyed, cutoffs.select("stratum", "cutoffs"), "stratum", "left")
    violations = (
        when(col("row.signals")[rule] > col("cutoffs")[rule], rule) for rule in RULES
    )
    failed_rules = array_compact(array(*violations))
    passes_all = ~col("row.base_failed") & (size(failed_rules) == 0)
    temp_column = unique_column_name(metrics, "verdict")
    result = struct(passes_all.alias("kept"), failed_rules.alias("failed_rules")).alias(
        temp_column
    )
    return flatten_struct(joined.select("row.*", result), temp_column)
