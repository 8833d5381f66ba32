"""Secret detection and redaction.

Values that match a known key format are always reported. Passwords have no fixed format, so other
values in a credential context are scored by guess cost to separate real ones from placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crowdpulse.llm.batches import map_shards
from crowdpulse.llm.columns import nest_row_with_text, with_struct_fields
from crowdpulse.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from crowdpulse.llm.text import replace_spans, sanitize_text

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Secret kind -> (regex whose first group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, _IGNORE_CASE_FLAGS), 12),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}
KINDS = (*SECRET_PATTERNS, "credential")

# Matches a credential after a keyword, in a URL, or in an HTTP Authorization header.
_CREDENTIAL_CONTEXT = re.compile(
    r"""
    (?: pass(?:word|wd|phrase|code) | [_-]pass | pwd | secret | token | credentials?
      | (?:api|access|secret|private)[_-]?key )
    ["']? (?: [ \t]* (?:=>|:=|[:=]) [ \t]* | [ ]is[ ] (?= ["'] | [^\s\d]{0,32}\d ) )
    (?: "([^"\n]+)" | '([^'\n]+)' | ([^\s"',;]*[^\s"',;.]) )
    | :// [^\s/:@]* : ([^\s/@]+) @
    | authorization:[ ]* (?:bearer|basic)[ ]+ ([\w.~+/=-]+)
    """,
    _IGNORE_CASE_FLAGS | re.VERBOSE,
)
# Any match of the patterns above contains one of these, so Arrow can prefilter in one linear pass.
_PREFILTER_PATTERN = r"(?i:pass|pwd|secret|token|credential|key|authorization:)|://[^/:@]*:|AKIA|[0-9a-f]{16}"
# Variables, template placeholders and function calls refer to a secret but do not contain one.
_VARIABLE_REFERENCE = re.compile(
    r"\$[A-Z_]+$|\$[{(]|\{\{|%\(|<[^>]*>?$|[a-z_][a-z_.]*[(\[]"
)

_SCHEMA = """
    secrets array<struct<
        kind: string, start: long, end: long, guess_bits: double, patterns: array<string>,
        match_start: long
    >>
"""


def _find_secrets(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> list[tuple]:
    pattern_matches = [
        (*match.span(1), kind, match.start())
        for kind, (regex, min_length) in SECRET_PATTERNS.items()
        for match in regex.finditer(text)
        if len(match[1]) >= min_length
    ]
    matched_spans = {(start, end) for start, end, *_ in pattern_matches}
    candidates = [
        (*match.span(match.lastindex), "credential", match.start(match.lastindex))
        for match in _CREDENTIAL_CONTEXT.finditer(text)
        if match.span(match.lastindex) not in matched_spans
        and not _VARIABLE_REFERENCE.match(match[match.lastindex])
    ]

    secrets = []
    get_segments = cache(estimator.segments)
    for start, end, kind, match_start in sorted(
        pattern_matches + candidates, key=lambda span: span[0]
    ):
        bits = patterns = None
        if kind in ("assign", "credential"):
            segments = get_segments(text[start:end])
            bits = sum(segment.bits for segment in segments)
            patterns = [segment.pattern for segment in segments]
        if kind != "credential" or bits >= min_bits:
            secrets.append((kind, start, end, bits, patterns, match_start))
    return secrets


def scan_secrets(
    docs: DataFrame, min_bits: float = 28.0, ranked_words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Add a `secrets` column of spans found in the full `text`, sorted by `start`, then by `KINDS`.

    Each span has a `kind` and code point offsets `start` and `end` (exclusive). `SECRET_PATTERNS`
    are matched left to right, without overlap within a kind. Any other value in a credential
    context is reported as a `credential` if its guess cost is at least `min_bits`. Assigned values
    and credentials also include `guess_bits` and the `patterns` of their lowest-cost segmentation.
    `start` is the offset of the secret itself. `match_start` equals `start`, except for
    assignments, where it is the offset of the keyword.

    Null or empty text yields no secrets. All rows are preserved, no shuffle is needed, and an
    existing `secrets` column is overwritten.
    """

    def scan_shards(shards: Iterator[pa.Array]) -> Iterator[tuple]:
        estimator = GuessCostEstimator(ranked_words)
        for texts in shards:
            candidate_texts = pc.if_else(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
            ).to_pylist()
            yield (
                [
                    _find_secrets(text, estimator, min_bits) if text else []
                    for text in candidate_texts
                ],
            )

    return with_struct_fields(
        docs, map_shards(sanitize_text("text"), _SCHEMA, scan_shards)
    )


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]", **options) -> DataFrame:
    """Replace the spans `scan_secrets` finds in `text` with `marker`, leaving all else intact."""
    scanned_df = scan_secrets(nest_row_with_text(docs), **options)
    redacted = replace_spans(col("text"), col("secrets"), marker)
    return scanned_df.select(
        col("row").withField("text", redacted).alias("row")
    ).select("row.*")
