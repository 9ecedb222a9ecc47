"""Vectorised pre-tokenisation of byte-level BPE vocabularies.

Byte-level BPE never merges across the pieces of this pattern, so a text's ids are those of its
pieces, one after another:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A piece starts where the class of character changes, so array operations over a whole batch of
texts find every start, and the few distinct pieces of a batch are encoded once each.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = range(4)
END_OF_TEXT = "<|endoftext|>"
#: Texts are handled this many bytes at a time; a longer text is handled by itself.
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kind = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return table


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about `most` bytes of text each, and at least one row."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield start, stop
        start = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and the offset where each begins (with the end)."""
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def _char_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _classes()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        wide = np.concatenate([data, np.zeros(3, np.uint8)])
        first = data[lead].astype(np.int32)
        follow = [wide[lead + i].astype(np.int32) & 0x3F for i in (1, 2, 3)]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = np.select([size == 2, size == 3],
                         [(first & 0x1F) << 6 | follow[0], (first & 0x0F) << 12 | follow[0] << 6 | follow[1]],
                         (first & 0x07) << 18 | follow[0] << 12 | follow[1] << 6 | follow[2])
        kind = table[code]
        for i in range(4):
            held = size > i
            kinds[lead[held] + i] = kind[held]
    return kinds


def _special_spans(data: np.ndarray, bounds: np.ndarray) -> list[int]:
    """Where the end-of-text marker stands inside a text."""
    found, raw, mark = [], data.tobytes(), END_OF_TEXT.encode()
    at = raw.find(mark)
    while at >= 0:
        if np.searchsorted(bounds, at, side="right") == np.searchsorted(bounds, at + len(mark) - 1, side="right"):
            found.append(at)
            at += len(mark) - 1
        at = raw.find(mark, at + 1)
    return found


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, and how many come before each text (with the total).

    The end-of-text marker is a piece of its own. `texts` holds no nulls.
    """
    data, bounds = raw_bytes(texts)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    marks = np.array(_special_spans(data, bounds), np.int64)
    hard = np.unique(np.concatenate([bounds, marks, marks + len(END_OF_TEXT)]))
    hard = hard[hard < len(data)]
    kinds = _char_classes(data)
    starts = np.empty(len(data) + 1, bool)
    starts[0] = starts[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:-1])
    # White space before other characters gives up its last one, which a plain space shares with what follows.
    starts[hard] = False
    after = np.flatnonzero(starts[1:-1] & (kinds[:-1] == SPACE)) + 1
    last = after - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    starts[last] = True
    starts[after] = data[last] != 0x20
    starts[hard] = True
    _cut_contractions(data, starts, hard)
    for at in marks:
        starts[at + 1:at + len(END_OF_TEXT)] = False
    offsets = np.flatnonzero(starts)
    pieces = pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                   [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pieces, np.searchsorted(offsets, bounds)


def _cut_contractions(data: np.ndarray, starts: np.ndarray, hard: np.ndarray) -> None:
    """An apostrophe that starts a piece takes s, t, m, d, re, ve or ll with it, and nothing more."""
    at = np.flatnonzero((data == 0x27) & starts[:-1])
    if not len(at):
        return
    ends = np.append(hard, len(data))[np.searchsorted(hard, at, side="right")]
    wide = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two = wide[at + 1], wide[at + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & (at + 2 <= ends)
    long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & (at + 3 <= ends)
    starts[at[short | long] + 1] = False
    starts[at[short] + 2] = True
    starts[at[long] + 3] = True
