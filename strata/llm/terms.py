"""The terms of whole batches of texts, as numpy arrays and exact dictionaries.

A term is a longest run of certain bytes, A-Z lower-cased. All bytes of characters beyond ASCII belong to terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm import pieces, words

_CODE = np.arange(256)
LETTERS = (_CODE >= 0x80) | np.isin(_CODE, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
LETTERS_AND_DIGITS = LETTERS | np.isin(_CODE, list(b"0123456789"))


class Terms:
    """The terms of some texts: `known` holds the different ones in UTF-8 order, `codes` their places there, one for each term."""

    def __init__(self, texts: pa.Array, kept: np.ndarray):
        data, bounds = pieces.raw_bytes(texts)
        held = kept[data]
        opens, closes = held.copy(), held.copy()
        opens[1:] &= ~held[:-1]
        closes[:-1] &= ~held[1:]
        edges = bounds[bounds < len(data)]
        opens[edges] = held[edges]
        edges = bounds[bounds > 0] - 1
        closes[edges] = held[edges]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        #: How many terms each text has.
        self.counts = np.diff(np.searchsorted(starts, bounds))
        offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(ends - starts)]).astype(np.int32)
        letters = words.LOWER[data[held]]
        coded = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        self.known = coded.dictionary.take(order)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.codes = place[coded.indices.to_numpy()]

    def postings(self, number: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term of each text once: its code, the text's number (its place, if none are given) and how often it stands there; sorted."""
        number = np.arange(len(self.counts)) if number is None else number
        width = max(1, len(number))
        found, times = np.unique(self.codes * width + np.repeat(number, self.counts), return_counts=True)
        return found // width, found % width, times


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where in sorted columns a new run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in columns])
    return np.flatnonzero(new)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 on in as few bytes as each needs, seven bits a byte; returns the bytes and each number's end among them."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        more = values >> bits > 0
        if not more.any():
            break
        size += more
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(size.max(initial=0)):
        held = size > i
        out[(ends - size)[held] + i] = values[held] >> 7 * i & 127 | 128 * (size[held] > i + 1)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that `pack` made these bytes of."""
    ends = np.flatnonzero(data < 128) + 1
    if len(ends) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])
    values = (data[starts] & 127).astype(np.int64)
    for i in range(1, (ends - starts).max()):
        held = ends - starts > i
        values[held] |= (data[starts[held] + i] & 127).astype(np.int64) << 7 * i
    return values


def as_binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Bytes cut at `ends` as an Arrow column."""
    offsets = np.concatenate([np.zeros(1, np.int64), ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
