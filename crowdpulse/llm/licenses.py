"""License detection with a positional index of rare words, using only DataFrame functions.

The first pass computes the document frequency of each template word. Each template is then indexed
by its anchors: the words with the highest inverse document frequency (IDF). The second pass looks
up the postings for each anchor in a document, and each posting votes for the implied start
position of its template. Only candidates supported by two postings are checked against the
template and its key phrases. The index is a literal in the query plan, so the corpus is never
shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    concat_ws,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from crowdpulse.llm.columns import index_range, total, with_struct_fields
from crowdpulse.llm.license_templates import TEMPLATES, Template
from crowdpulse.llm.text import ALPHANUMERIC_WORD, ascii_lower, sanitize_text, words
from crowdpulse.primitives.columns import bind_once

MAX_TEMPLATE_WORDS = 100_000

_TEMPLATE_TYPE = """array<struct<
    label: string, words: array<string>, weights: array<double>, phrases: array<string>, drift: int
>>"""
# Each vote is encoded as a sortable integer: template ID * _STRIDE + _ORIGIN + start position.
_STRIDE = 2**33
_ORIGIN = 2**31


def _tokenize(text: str) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD, text.encode().lower().decode())


def _document_words() -> Column:
    return words(ascii_lower(sanitize_text("text")), ALPHANUMERIC_WORD)


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each word's smoothed IDF, collecting only one count per word to the driver."""
    doc_terms = array_distinct(
        F.filter(_document_words(), lambda word: word.isin(*vocabulary))
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    exploded = docs.select(explode(array_append(doc_terms, "")).alias("word"))
    counts = defaultdict(int, exploded.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _select_anchors(weights: Sequence[float], min_score: float) -> list[int]:
    """Return offsets of a template's rarest words, enough that any match contains at least two."""
    by_rarity = sorted(range(len(weights)), key=lambda offset: -weights[offset])
    count = 2
    max_single_anchor_score = 1 - weights[by_rarity[1]]
    while count < len(weights) and max_single_anchor_score >= min_score - 1e-6:
        max_single_anchor_score -= weights[by_rarity[count]]
        count += 1
    return by_rarity[:count]


def _index(
    docs: DataFrame, templates: Sequence[Template], min_score: float, drift: int
) -> tuple[list[dict], dict[str, list[int]]]:
    """Build IDF-weighted templates and anchor postings, encoded as votes from word position 0."""
    tokenized = [_tokenize(template.text) for template in templates]
    if (
        min(map(len, tokenized), default=0) < 2
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Templates need 2 words each, and {MAX_TEMPLATE_WORDS} at most in all."
        )
    idf = inverse_document_frequencies(docs, sorted(set().union(*tokenized)))

    entries, postings = [], defaultdict(list)
    for template_id, (template, tokens) in enumerate(
        zip(templates, tokenized, strict=True)
    ):
        total_idf, is_name = sum(idf[word] for word in tokens), not template.key_phrases
        weights = [idf[word] / total_idf for word in tokens]
        phrases = [template.text] if is_name else template.key_phrases
        entries.append(
            {
                "label": template.label,
                "words": tokens,
                "weights": weights,
                "phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
                "drift": 0 if is_name else drift,
            }
        )
        for offset in _select_anchors(weights, 1.0 if is_name else min_score):
            postings[tokens[offset]].append(template_id * _STRIDE + _ORIGIN - offset)
    return entries, postings


def _find_supported_votes(
    doc_words: Column, postings: Mapping[str, list[int]], drift: int
) -> Column:
    """Return the sorted, distinct votes that are followed by another vote within `drift` words."""
    lookup = _typed_literal(postings, "map<string, array<long>>")
    anchor_positions = F.filter(
        index_range(F.size(doc_words)), lambda i: doc_words[i].isin(*postings)
    )
    anchor_votes = transform(
        anchor_positions, lambda i: transform(lookup[doc_words[i]], lambda v: v + i)
    )
    return bind_once(
        sort_array(flatten(anchor_votes)),
        lambda votes: array_distinct(
            F.filter(votes, lambda vote, i: get(votes, i + 1) - vote <= drift)
        ),
    )


def _score_candidate(doc_words: Column, vote: Column, entries: Column) -> Column:
    """Score the candidate match encoded by `vote`. The score is 0 if a key phrase is missing."""
    template_id = floor(vote / _STRIDE).cast("int")
    start = (vote % _STRIDE - _ORIGIN).cast("int")

    def score_template(template: Column) -> Column:
        def slice_with_drift(position: Column, count: Column | int) -> Column:
            lower_bound = greatest(position - template["drift"], lit(0))
            size = greatest(position + count + template["drift"] - lower_bound, lit(0))
            return F.slice(doc_words, lower_bound + 1, size)

        def score_word(word: Column, offset: Column) -> Column:
            found = array_contains(slice_with_drift(start + offset, 1), word)
            return when(found, template["weights"][offset]).otherwise(0.0)

        passage = concat_ws(
            " ", lit(""), slice_with_drift(start, F.size(template["words"])), lit("")
        )
        phrases = template["phrases"]
        has_all_phrases = bind_once(
            passage, lambda text: forall(phrases, lambda p: text.contains(p))
        )
        score = F.round(total(transform(template["words"], score_word), "double"), 6)
        return struct(
            template_id.alias("template"),
            template["label"].alias("label"),
            start.alias("first_word"),
            when(has_all_phrases, score).otherwise(0.0).alias("score"),
            template["drift"].alias("drift"),
        )

    return bind_once(entries[template_id], score_template)


def _deduplicate_nearby_matches(matches: Column, drift: int) -> Column:
    """Keep the highest-scoring match when an edited notice matches at several nearby positions."""

    def is_best(match: Column, i: Column) -> Column:
        def outranks_match(other: Column) -> Column:
            delta = match["first_word"] - other["first_word"]
            is_duplicate = (other["template"] == match["template"]) & (
                F.abs(delta) <= 2 * match["drift"]
            )
            wins_tie = (other["score"] == match["score"]) & (delta > 0)
            return is_duplicate & ((other["score"] > match["score"]) | wins_tie)

        nearby = F.slice(matches, greatest(i - 2 * drift, lit(0)) + 1, 4 * drift + 1)
        return ~exists(nearby, outranks_match)

    def format_match(match: Column) -> Column:
        first_word = greatest(match["first_word"], lit(0))
        return match.withField("first_word", first_word).dropFields("drift")

    return transform(F.filter(matches, is_best), format_match)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.75,
    drift: int = 3,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches in the full `text`.

    Words are runs of letters and digits, with ASCII letters lowercased. Each match has a `template`
    index, `label`, `first_word` and `score`. The score is the fraction of the template's IDF weight
    found at the expected positions, allowing for `drift` inserted or missing words. A notice must
    reach `min_score` and contain all its key phrases; a license name must match word for word.

    Null or empty texts have no words and no matches. Preserves all rows, including duplicates, and
    overwrites existing columns with the same names.
    """
    entries, postings = _index(docs, templates, min_score, drift)
    template_array = _typed_literal(entries, _TEMPLATE_TYPE)

    def scan(doc_words: Column) -> Column:
        votes = _find_supported_votes(doc_words, postings, drift)
        candidates = transform(
            votes, lambda vote: _score_candidate(doc_words, vote, template_array)
        )
        verified = F.filter(candidates, lambda match: match["score"] >= min_score)
        matches = bind_once(
            verified, lambda hits: _deduplicate_nearby_matches(hits, drift)
        )
        return struct(
            F.size(doc_words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    return with_struct_fields(docs, bind_once(_document_words(), scan))
