"""Column expressions for text normalization, word extraction and span replacement."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from crowdpulse.primitives.columns import bind_once

# Matches runs of any characters except ASCII whitespace.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
# Matches runs of digits, a-z and non-ASCII characters, so punctuation also separates words.
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str) -> Column:
    """Return an array of all matches of `pattern` in `text`."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in `text` with `replacement`, merging overlapping spans.

    Spans have `start` and `end` offsets in code points. When starts and ends are sorted
    independently, the text between one end and the next start lies outside every span.
    """
    valid_text = make_valid_utf8(text)
    gaps = arrays_zip(
        array_prepend(sort_array(spans["end"]), 0).alias("start"),
        array_append(sort_array(spans["start"]), F.length(valid_text)).alias("end"),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, size(spans))
    )

    def extract_gaps(characters: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            start = gap["start"] + 1
            length = gap["end"] - gap["start"]
            return array_join(
                F.slice(characters, start.cast("int"), length.cast("int")), ""
            )

        return transform(retained_gaps, slice_gap)

    # Slice a character array, since substring would rescan the text from the start for every span.
    replaced_text = array_join(
        bind_once(split(valid_text, ""), extract_gaps), replacement
    )
    return when(size(spans) > 0, replaced_text).otherwise(text)
