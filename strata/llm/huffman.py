"""Canonical, length-limited Huffman codes over arrays of integers, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

#: Longest code in bits, so that one look-up of as many bits decodes a symbol.
LONGEST = 16
#: Symbols between two checkpoints.
BLOCK = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The best code length of each symbol with no code over `longest` bits; 0 for a count of 0.

    Coins of each width are packaged in pairs and merged with the symbols' own weights; a symbol's
    length is the number of widths at which its coin is among the cheapest that are needed.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols don't fit in codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    need = 2 * len(order) - 2
    for own in reversed(levels):
        taken = int(own[:need].sum())
        lengths[order[:taken]] += 1
        need = 2 * (need - taken)
    return lengths


class Code:
    """The canonical code with the given lengths: shorter codes first, equal lengths by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        used = np.flatnonzero(self.lengths)
        self._order = used[np.argsort(self.lengths[used], kind="stable")]
        size = self.lengths[self._order].astype(np.int64)
        width = np.int64(1) << (LONGEST - size)
        self.codes = np.zeros(len(self.lengths), np.uint32)
        self.codes[self._order] = (np.cumsum(width) - width) >> (LONGEST - size)
        self._symbol = np.zeros(1 << LONGEST, np.int32)
        held = np.repeat(self._order, width)
        self._symbol[:len(held)] = held

    def pack(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Packs lists of symbols; list i holds symbols[bounds[i]:bounds[i + 1]] and starts on a full byte.

        Returns all bytes, each list's first byte (with the end), every checkpoint's bit offset in its
        list, and each list's first checkpoint (with the end).
        """
        size = self.lengths[symbols].astype(np.int64)
        if len(size) and not size.min():
            raise ValueError("a symbol without a code")
        ends = np.concatenate([[0], np.cumsum(size)])
        first = np.concatenate([[0], np.cumsum((np.diff(ends[bounds]) + 7) >> 3)])
        counts = np.diff(bounds)
        at = ends[:-1] + np.repeat(first[:-1] * 8 - ends[bounds[:-1]], counts)
        word = at >> 5
        window = self.codes[symbols].astype(np.uint64) << (64 - (at & 31) - size).astype(np.uint64)
        words = int(first[-1] + 3 >> 2) + 2
        packed = np.bincount(word, window >> np.uint64(32), words)
        packed += np.bincount(word + 1, window & np.uint64(0xFFFFFFFF), words)
        blocks = -(-counts // BLOCK)
        marks = np.concatenate([[0], np.cumsum(blocks)])
        in_list = np.arange(marks[-1]) - np.repeat(marks[:-1], blocks)
        token = np.repeat(bounds[:-1], blocks) + in_list * BLOCK
        return (packed.astype(">u4").view(np.uint8)[:first[-1]], first,
                at[token] - np.repeat(first[:-1] * 8, blocks), marks)

    def unpack(self, data: np.ndarray, first: np.ndarray, checkpoints: np.ndarray, marks: np.ndarray,
               counts: np.ndarray) -> np.ndarray:
        """The symbols of all lists in a row, from what pack() returned and each list's length.

        All blocks are decoded side by side, one symbol each at a time.
        """
        ends = np.concatenate([[0], np.cumsum(counts)])
        symbols = np.zeros(ends[-1], np.int32)
        blocks = np.diff(marks)
        in_list = np.arange(marks[-1]) - np.repeat(marks[:-1], blocks)
        left = np.minimum(np.repeat(counts, blocks) - in_list * BLOCK, BLOCK)
        order = np.argsort(-left, kind="stable")
        left = left[order]
        at = (checkpoints + np.repeat(first[:-1] * 8, blocks))[order]
        to = (np.repeat(ends[:-1], blocks) + in_list * BLOCK)[order]
        wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
        wide = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
        busy = np.searchsorted(-left, -np.arange(BLOCK), side="left")
        for step in range(int(left[0]) if len(left) else 0):
            n = busy[step]
            here = at[:n]
            symbol = self._symbol[wide[here >> 3] >> (8 - (here & 7)).astype(np.uint32) & 0xFFFF]
            symbols[to[:n] + step] = symbol
            here += self.lengths[symbol]
        return symbols
