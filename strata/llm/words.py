"""Words, word windows and counts of whole batches of texts, as numpy arrays.

A word is a run of characters other than the space and the five control characters from tab to
carriage return.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm import pieces

WINDOW = 5
#: Odd multipliers that make a window's hash depend on the order of its words.
ORDER = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
IS_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
IS_MARK = np.isin(np.arange(256), list(b"!\"'()+,-./:;=?@[\\]^_`{}~"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for each i."""
    kind = np.uint64 if values.dtype == np.uint64 else np.int64
    total = np.concatenate([np.zeros(1, kind), np.cumsum(values, dtype=kind)])
    return total[bounds[1:]] - total[bounds[:-1]]


def count_true(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of flags[bounds[i]:bounds[i + 1]] are set, for each i; fast where few are."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, taken eight at a time."""
    wide = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), wide, strides=(1,))
    sizes = ends - starts
    found = mix(sizes.astype(np.uint64) + ORDER[0])
    busy, step = np.arange(len(starts)), 0
    while len(busy := busy[sizes[busy] > step] if step else np.flatnonzero(sizes)):
        left = np.minimum(sizes[busy] - step, 8)
        part = eight[starts[busy] + step] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (64 - 8 * left).astype(np.uint64))
        found[busy] = mix(found[busy] * ORDER[1] + part)
        step += 8
    return found


class Words:
    """The words of some texts; `before` counts the words before each text (with the total)."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.bounds = pieces.raw_bytes(texts)
        if lower:
            self.data = LOWER[self.data]
        space = IS_SPACE[self.data]
        self.spaces = np.flatnonzero(space)
        opens, closes = ~space, ~space
        opens[1:] &= space[:-1]
        closes[:-1] &= space[1:]
        edges = self.bounds[self.bounds < len(self.data)]
        opens[edges] = ~space[edges]
        edges = self.bounds[self.bounds > 0] - 1
        closes[edges] = ~space[edges]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.before = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.before)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each window of WINDOW words inside a text, and the window's hash."""
        first = np.flatnonzero(np.arange(len(self.hashes)) + WINDOW <= np.repeat(self.before[1:], self.counts))
        total = np.zeros(len(first), np.uint64)
        for i, factor in enumerate(ORDER):
            total += self.hashes[first + i] * factor
        return first, mix(total)

    def repeated(self) -> np.ndarray:
        """For each word, whether it stands in a window that its text holds twice or more."""
        first, windows = self.windows()
        twice = pd.Series(windows ^ mix(self.text_of[first].astype(np.uint64) + np.uint64(1))).duplicated(keep=False).to_numpy()
        found = np.zeros(len(self.hashes), bool)
        for i in range(WINDOW):
            found[first[twice] + i] = True
        return found

    def repeated_lines(self) -> np.ndarray:
        """For each text, the lines with a word that equal an earlier line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        opens = np.union1d(breaks + 1, self.bounds[:-1])
        opens = opens[opens < len(self.data)]
        upto = np.append(opens[1:], len(self.data))
        upto = upto - np.isin(upto - 1, breaks)
        filled = np.diff(np.searchsorted(self.starts, np.append(opens, len(self.data)))) > 0
        opens, upto = opens[filled], upto[filled]
        owner = np.searchsorted(self.bounds, opens, side="right") - 1
        lines = hash_spans(self.data, opens, upto) ^ mix(owner.astype(np.uint64) + np.uint64(1))
        return np.bincount(owner[pd.Series(lines).duplicated().to_numpy()], minlength=len(self.counts))

    def distinct(self) -> np.ndarray:
        """For each text, its number of different words."""
        seen = pd.Series(self.hashes ^ mix(self.text_of.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
        return self.counts - count_true(seen, self.before)


STATISTICS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
              "n_distinct_words", "n_upper", "n_digits", "n_marks")


def _describe(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    data, bounds = words.data, words.bounds
    n_chars = np.diff(bounds) - count_true((data & 0xC0) == 0x80, bounds)
    n_spaces = np.diff(np.searchsorted(words.spaces, bounds))
    return [n_chars, words.counts, n_chars - n_spaces, count_true(IS_SYMBOL[data], bounds),
            count_true(data == 0x0A, bounds) + 1, words.repeated_lines(), count_true(words.repeated(), words.before),
            words.distinct(), *(count_true(kind[data], bounds) for kind in (IS_UPPER, IS_DIGIT, IS_MARK))]


def statistics(text: Column) -> Column:
    """A struct with these counts of each whole text; a null text counts as empty.

    n_chars: code points. n_words: words. word_chars: code points in words. n_symbols: characters of
    #*$%&|<>. n_lines: lines. n_dup_lines: lines with a word that equal an earlier line. n_repeat_words:
    words in five-word windows that the text holds twice or more, the first included. n_distinct_words:
    different words. n_upper, n_digits, n_marks: ASCII capitals, digits and other punctuation.
    """

    @F.arrow_udf(", ".join(f"{x} bigint" for x in STATISTICS))
    def run(texts: pa.Array) -> pa.Array:
        parts = [_describe(texts.slice(a, b - a)) for a, b in pieces.text_slices(texts)] or [[np.zeros(0, np.int64)] * len(STATISTICS)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], list(STATISTICS))

    return run(F.coalesce(text, F.lit("")))
