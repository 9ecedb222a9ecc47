"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A token sequence is the encoding of its bytes exactly if every two neighbours could stand side by
side. So each prefix of a piece has one last token: the one that matches the prefix's end and gets
on with the last token of what comes before. A suffix automaton over the vocabulary lists the tokens
that end at each byte, one pass stores the last token of every prefix, and the way back emits the
ids. Time is linear in the length of a piece, however long it is.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import pieces, vocabulary

NEVER = 1 << 60
#: Pairs of tokens whose compatibility a worker remembers, and pieces whose ids it does.
REMEMBERED_PAIRS, REMEMBERED = 250_000, 150_000
#: Bytes of text that are encoded and decoded at once where both go on together.
AT_ONCE = 1 << 20


class PrefixEncoder:
    """Exact byte-pair encoding of pieces for the vocabulary at `path`."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self._merges: dict[tuple[int, int], int] = {}
        made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self._merges[pair] = rank
            made_of.setdefault(ids[left + right], (*pair, rank))
        self._ends = {i: _edge(i, made_of, 1) for i in ids.values()}
        self._begins = {i: _edge(i, made_of, 0) for i in ids.values()}
        letters = vocabulary.byte_letters()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, i in ids.items():
            self._automaton.add_word("".join(chr(letters[c]) for c in token), (i, len(token)))
        self._automaton.make_automaton()
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._pairs: dict[int, bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the bytes of both tokens together leaves the border between them.

        It doesn't if some merge across the border comes before both tokens at the border have been
        merged into longer ones; of equal merges, the one further left comes first.
        """
        rank = self._merges.get
        for a, a_until in self._ends[left]:
            for b, b_until in self._begins[right]:
                across = rank((a, b))
                if across is not None and across < a_until and across <= b_until:
                    return False
        return True

    def encode(self, piece: str) -> list[int]:
        """The ids of one piece."""
        if piece in self._special:
            return [self._special[piece]]
        letters = piece.encode().decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(letters) + 1)
        pairs = self._pairs
        for end, token in self._automaton.iter(letters):
            if last[end + 1] is not None:
                continue
            before = end + 1 - token[1]
            if before == 0:
                last[end + 1] = token
                continue
            left = last[before][0]
            key = left << 32 | token[0]
            fits = pairs.get(key)
            if fits is None:
                fits = self.compatible(left, token[0])
                if len(pairs) < REMEMBERED_PAIRS:
                    pairs[key] = fits
            if fits:
                last[end + 1] = token
        ids, at = [], len(letters)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def encode_pieces(self, words: list[str]) -> list[bytes]:
        """Each piece's ids as packed 32-bit integers."""
        ids = list(map(self.encode, words))
        raw = np.array([i for x in ids for i in x], np.int32).tobytes()
        ends = np.cumsum([len(x) * 4 for x in ids]).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]


def _edge(token: int, made_of: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, int]]:
    """The tokens that stand at one edge of `token` while it is merged, and the merge that ends each."""
    found, until = [(token, NEVER)], NEVER
    while token in made_of:
        until = made_of[token][2]
        token = made_of[token][side]
        found.append((token, until))
    return found


@lru_cache(maxsize=2)
def encoder(path: str) -> vocabulary.TextEncoder:
    return vocabulary.TextEncoder(PrefixEncoder(path).encode_pieces, REMEMBERED)


@lru_cache(maxsize=2)
def _token_array(path: str) -> pa.Array:
    return pa.array(vocabulary.token_bytes(path), pa.binary())


@lru_cache(maxsize=1)
def _numerals(size: int) -> pa.Array:
    return pa.array([str(i).encode() for i in range(size)], pa.binary())


def _joined(ids: pa.Array, names: pa.Array, between: bytes) -> pa.Array:
    """For each list of ids, their names in a row."""
    sizes = pc.list_value_length(ids).to_numpy()
    held = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), names.take(ids.flatten()))
    return pc.binary_join(held, between)


def decode_ids(ids: pa.Array, path: str) -> pa.Array:
    """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
    done = [pa.array([], pa.string())]
    for start, stop in _list_slices(ids):
        raw = _joined(ids.slice(start, stop - start), _token_array(path), b"")
        try:
            done.append(raw.cast(pa.string()))
        except pa.ArrowInvalid:
            done.append(pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string()))
    return pa.concat_arrays(done)


def _list_slices(lists: pa.Array) -> list[tuple[int, int]]:
    """Row ranges of about four million ids each."""
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    cuts = np.unique(np.searchsorted(ends, np.arange(0, (ends[-1] if len(ends) else 0) + 1, 4 << 20), side="left"))
    cuts = np.unique(np.concatenate([[0], cuts, [len(lists)]]))
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def encode(text: Column, path: str) -> Column:
    """The ids of a text column as an array, equal to the tokenizers library's without added special
    tokens. A null text counts as empty; an empty text has no ids."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return encoder(path)(texts)

    return run(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The text of a column of ids, special tokens included; a null array counts as empty."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, path)

    return run(F.coalesce(ids, F.array().cast("array<int>")))


def encode_checked(text: Column, path: str) -> Column:
    """A struct of a text's ids and whether decoding them gives the text back.

    Both are done together for a little text at a time, so the ids don't come back to Python and few are held at once. A null text counts as empty.
    """

    @F.arrow_udf("ids array<int>, lossless boolean")
    def run(texts: pa.Array) -> pa.Array:
        ids, same = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.bool_())]
        for start, stop in pieces.text_slices(texts, AT_ONCE):
            part = texts.slice(start, stop - start)
            ids.append(encoder(path)(part))
            same.append(pc.equal(decode_ids(ids[-1], path), part))
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(same)], ["ids", "lossless"])

    return run(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, path: str | None = None, text: str = "text", to: str = "ids") -> DataFrame:
    """Adds each row's ids as the column `to`, which replaces one of that name; every row stays."""
    return docs.withColumn(to, encode(docs[text], path or vocabulary.default_path()))


def digests(ids: Column, path: str) -> Column:
    """A struct of each list's length and SHA-256 (as decimal ids with commas), and that of the decoded text.

    Put around encode() it takes the ids inside the same Python process, so that Spark doesn't copy them.
    """
    sha = lambda x: hashlib.sha256(x.as_buffer()).hexdigest()

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def run(lists: pa.Array) -> pa.Array:
        written, decoded = [], []
        for start, stop in _list_slices(lists):
            part = lists.slice(start, stop - start)
            written += map(sha, _joined(part, _numerals(len(_token_array(path))), b","))
            decoded += map(sha, decode_ids(part, path))
        sizes = pc.list_value_length(lists).cast(pa.int64())
        return pa.StructArray.from_arrays([sizes, pa.array(written, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(ids)


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, the digest of its ids and that of the text decoded from them.

    The last one equals the digest of the document's own text, since byte-level encoding loses nothing.
    """
    path = vocabulary.default_path()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digests(encode(F.col("text"), path), path).alias("found")).select("doc_id", "found.*")
