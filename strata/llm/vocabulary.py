"""Token ids of whole texts, through the distinct pieces of each batch."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm import pieces

#: Pieces that a worker remembers; the rest are encoded again when they return.
REMEMBERED = 600_000
#: Bytes of text that are encoded at once: more share their distinct pieces, fewer take less memory.
AT_ONCE = 8 << 20


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a function that gives each distinct piece's ids as packed 32-bit integers."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self._encode_pieces, self._remembered = encode_pieces, remembered
        self._known: dict[str, bytes] = {}

    def _ids_of(self, distinct: list[str]) -> list[bytes]:
        found = list(map(self._known.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            words = [distinct[i] for i in missing]
            new = self._encode_pieces(words)
            for i, ids in zip(missing, new):
                found[i] = ids
            room = self._remembered - len(self._known)
            if room > 0:
                self._known.update(zip(words[:room], new))
        return found

    def __call__(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; `texts` holds no nulls."""
        done = [pa.array([], pa.list_(pa.int32()))]
        for start, stop in pieces.text_slices(texts, AT_ONCE):
            found, before = pieces.split(texts.slice(start, stop - start))
            coded = found.dictionary_encode()
            ids = self._ids_of(coded.dictionary.to_pylist())
            ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) >> 2)])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(ids), np.int32)))
            codes = coded.indices.to_numpy()
            upto = np.concatenate([[0], np.cumsum(np.diff(ends)[codes])])[before]
            done.append(pa.ListArray.from_arrays(pa.array(upto.astype(np.int32)), lists.take(coded.indices).flatten()))
        return pa.concat_arrays(done)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> TextEncoder:
    """Encodes as the tokenizers library does without added special tokens; one encoder a process."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    model, special = library.model, {token.content: i for i, token in library.get_added_tokens_decoder().items()}
    letters = {byte: ord(letter) for letter, byte in byte_letters().items()}

    def encode(words: list[str]) -> list[bytes]:
        # The texts are cut into pieces already, so the model alone is asked, in its own letters.
        sizes, ids = [], []
        for word in words:
            found = [special[word]] if word in special else [x.id for x in model.tokenize(word.encode().decode("latin-1").translate(letters))]
            sizes.append(4 * len(found))
            ids += found
        raw, ends = np.array(ids, np.int32).tobytes(), np.cumsum(sizes).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    return TextEncoder(encode)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 letters stand
    for themselves, the other bytes take the letters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    held = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    held |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return [held.get(i, b"") for i in range(max(held) + 1)]


def packed_column(text: Column, path: str, end: int) -> Column:
    """The ids of a text column and the id `end`, as little-endian 32-bit integers in a row.

    Spark hands such bytes on without touching each id. A null text counts as empty.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = library_encoder(path)(texts)
        closes = np.cumsum(pc.list_value_length(ids).to_numpy().astype(np.int64))
        raw = np.insert(ids.flatten().to_numpy(), closes, end).astype("<i4")
        ends = np.concatenate([[0], closes + np.arange(1, len(closes) + 1)]) * 4
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])

    return encode(F.coalesce(text, F.lit("")))
