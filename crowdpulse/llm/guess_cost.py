"""Password strength estimation, based on Wheeler, "zxcvbn" (USENIX Security, 2016).

An attacker tries patterns before random strings. The cost of a value is therefore that of its
cheapest segmentation into words, dates, repeats, keyboard walks, sequences and brute-force spans.
Costs are in bits (log2 of the number of guesses), so segment costs are additive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import comb, inf, log2
from typing import NamedTuple

# Words used in weak passwords and placeholders, most common first.
COMMON_WORDS = """
    password secret token key api test admin your my example changeme change me here default pass
    user root login demo dummy sample placeholder none null true false string value redacted hidden
    insert enter replace put goes the this is a not real fake todo new old super very strong top
    access auth client private public app dev prod local db database server master guest welcome
    letmein qwerty abc iloveyou monkey dragon football baseball soccer sunshine princess shadow
    superman batman starwars trustno hello freedom whatever computer internet love money summer
    winter spring autumn flower orange apple cookie cheese pepper ginger tiger hunter killer ninja
    foo bar baz env environ config settings required optional undefined empty unknown invalid
    incorrect correct wrong expired missing valid bearer name id with for and in to of some random
""".split()

# Maps each leetspeak character to the letters it can replace.
_LEET_SUBSTITUTIONS = dict(
    pair.split("=") for pair in "@=a 4=a 8=b 3=e 9=g 1=il !=i 0=o $=s 5=s 7=t".split()
)

# US keyboard rows: unshifted keys, shifted keys and the row's indent in half-key units.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (indent + 2 * column, row, shifted)
    for row, (*layers, indent) in enumerate(_KEYBOARD)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(-2, 0), (2, 0), (-1, -1), (1, -1), (-1, 1), (1, 1)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Date patterns, each paired with the size of its search space.
_DATE_PATTERNS = [(re.compile(_YEAR), 200)] + [
    (re.compile(rf"{first}([-./_]?){second}\1{third}"), 3 * 366 * years)
    for year, years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]

_SEGMENT_BITS = 1.0
_SEPARATORS = "_-. "
_MAX_REPEAT_UNIT_LENGTH = 16
_MAX_WALK_LENGTH = 32


class Segment(NamedTuple):
    """A span of a value, the `pattern` it matches, and its cost in bits."""

    start: int
    end: int
    pattern: str
    bits: float


def brute_force_bits(value: str) -> float:
    """Return the bits per character for the smallest standard character set that covers `value`."""
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) and not value.isdigit():
        return 4.0
    char_classes = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9a-zA-Z]", 33))
    return log2(
        sum(size for pattern, size in char_classes if re.search(pattern, value)) or 1
    )


class GuessCostEstimator:
    """Estimates guess cost using a ranked word list, in which earlier words are guessed first."""

    def __init__(self, ranked_words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word: rank for rank, word in reversed(list(enumerate(ranked_words, 1)))
        }
        self._prefixes = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the cost of the cheapest segmentation, or 0 for an empty string."""
        return sum(segment.bits for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Find the cheapest segmentation by dynamic programming, in time linear in `len(value)`."""
        bits_per_char = brute_force_bits(value)
        min_cost = [0.0] + [inf] * len(value)
        last_segment = [None] * (len(value) + 1)

        def update_min_cost(segment: Segment) -> None:
            if (cost := min_cost[segment.start] + segment.bits) < min_cost[segment.end]:
                min_cost[segment.end], last_segment[segment.end] = cost, segment

        # All brute-force spans cost the same per character, so track only the cheapest start.
        span_start = 0
        for start, matches in enumerate(self.patterns(value)):
            if (
                min_cost[start]
                < min_cost[span_start] + (start - span_start) * bits_per_char
            ):
                span_start = start
            brute_force_cost = _SEGMENT_BITS + (start + 1 - span_start) * bits_per_char
            update_min_cost(
                Segment(span_start, start + 1, "brute_force", brute_force_cost)
            )
            for segment in matches:
                update_min_cost(segment)

        path, end = [], len(value)
        while end:
            path.append(last_segment[end])
            end = last_segment[end].start
        return path[::-1]

    def patterns(self, value: str) -> Iterator[list[Segment]]:
        """Yield the word, date, repeat, keyboard walk and sequence matches starting at each position."""
        repeat_ends = [0] * (_MAX_REPEAT_UNIT_LENGTH + 1)
        unit_bits = {}
        for start in range(len(value)):
            matchers = {
                "word": self._words(value, start),
                "date": _match_dates(value, start),
                "repeat": self._repeats(value, start, repeat_ends, unit_bits),
                "keyboard_walk": _match_keyboard_walks(value, start),
                "alphabet_walk": _match_sequences(value, start),
            }
            yield [
                Segment(start, end, pattern, _SEGMENT_BITS + bits)
                for pattern, matches in matchers.items()
                for end, bits in matches
            ]

    def _words(self, value: str, start: int) -> Iterator[tuple[int, float]]:
        """Match dictionary words in any case or in leetspeak, with an optional trailing separator."""
        candidates, end = [""], start
        while candidates and end < len(value):
            letters = _LEET_SUBSTITUTIONS.get(value[end], "") + value[end].lower()
            candidates = [
                s + c for s in candidates for c in letters if s + c in self._prefixes
            ]
            end += 1
            if ranks := [
                self._ranks[word] for word in candidates if word in self._ranks
            ]:
                token = value[start:end]
                leet_count = sum(char in _LEET_SUBSTITUTIONS for char in token)
                bits = log2(min(ranks)) + _case_bits(token) + leet_count
                yield end, bits
                if end < len(value) and value[end] in _SEPARATORS:
                    yield end + 1, bits + 1

    def _repeats(
        self,
        value: str,
        start: int,
        repeat_ends: list[int],
        unit_bits: dict[str, float],
    ) -> Iterator[tuple[int, float]]:
        """Match the longest repeat of each unit. `repeat_ends` caches how far each period extends."""
        for period in range(
            1, min(_MAX_REPEAT_UNIT_LENGTH, (len(value) - start) // 2) + 1
        ):
            end = max(repeat_ends[period], start + period)
            while end < len(value) and value[end] == value[end - period]:
                end += 1
            repeat_ends[period] = end
            if (count := (end - start) // period) > 1:
                unit = value[start : start + period]
                if unit in (unit + unit)[1:-1]:
                    continue
                if unit not in unit_bits:
                    unit_bits[unit] = self.bits(unit) - _SEGMENT_BITS
                yield start + count * period, unit_bits[unit] + log2(count)


def _case_bits(token: str) -> float:
    upper_count = sum(map(str.isupper, token))
    letter_count = sum(map(str.isalpha, token))
    if not upper_count:
        return 0.0
    if upper_count >= letter_count or upper_count == 1 and token[0].isupper():
        return 1.0
    return 1 + log2(comb(letter_count, upper_count))


def _match_dates(value: str, start: int) -> Iterator[tuple[int, float]]:
    if value[start].isdigit():
        for pattern, date_count in _DATE_PATTERNS:
            if match := pattern.match(value, start):
                yield match.end(), log2(date_count) + (0 if match[0].isdigit() else 2)


def _match_keyboard_walks(value: str, start: int) -> Iterator[tuple[int, float]]:
    """Match three or more adjacent keys; each change of direction or shift state adds cost."""
    bits = log2(len(_KEY_POSITIONS))
    prev_direction = None
    for i in range(start + 1, min(start + _MAX_WALK_LENGTH, len(value))):
        prev_key = _KEY_POSITIONS.get(value[i - 1])
        key = _KEY_POSITIONS.get(value[i])
        if not prev_key or not key:
            return
        if (
            direction := (key[0] - prev_key[0], key[1] - prev_key[1])
        ) not in _NEIGHBOUR_OFFSETS:
            return
        bits += (direction != prev_direction) * log2(len(_NEIGHBOUR_OFFSETS)) + (
            prev_key[2] != key[2]
        )
        prev_direction = direction
        if i - start >= 2:
            yield i + 1, bits + log2(i - start)


def _match_sequences(value: str, start: int) -> Iterator[tuple[int, float]]:
    """Match ascending or descending runs of three or more characters, such as `abcd` or `9876`."""
    for step in (1, -1):
        for i in range(start + 1, min(start + _MAX_WALK_LENGTH, len(value))):
            if ord(value[i]) - ord(value[i - 1]) != step:
                break
            if i - start >= 2:
                base_guesses = 4 if value[start] in "aA01" else 2 * 36
                yield i + 1, log2(base_guesses * (i - start))
