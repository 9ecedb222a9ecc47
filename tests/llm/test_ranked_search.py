"""Ranked search against scoring every document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np

from strata.llm import ranked_search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string"


def in_text(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(docs, items, k=10):
    held = [(i, in_text(t)) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item, text in dict.fromkeys(items):
        asked, scores = in_text(text), []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, r in asked.items() if t in c)
            scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(found)


def ranked(spark, docs, items, **how):
    lists = ranked_search.index(spark.createDataFrame(docs, SCHEMA).repartition(3))
    return sorted(tuple(r) for r in ranked_search.search(lists, spark.createDataFrame(items, "item_id long, text string"), **how).collect())


def test_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(3)
    vocabulary = [f"w{int(draw.paretovariate(0.7)) % 900}" for _ in range(3000)] + ["Été", "漢字", "A1", "a1"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=int(draw.paretovariate(0.8)) % 400))) for i in range(3000)]
    docs += [(5000 + i, docs[7][1]) for i in range(30)] + [(6000, None), (6001, ""), (6002, "..."), (6003, "w1 " * 40_000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 30)))) for i in range(40)] + [(100, docs[7][1]), (101, None), (102, "unheard"), (103, "W1-w1\x00w1")]
    assert ranked(spark, docs, items) == plain_ranking(docs, items)
    # Few queries at once, so that they are answered in several parts.
    monkeypatch.setattr(ranked_search, "QUERIES", 5)
    assert ranked(spark, docs, items, k=3) == plain_ranking(docs, items, k=3)


def test_odd_rows(spark):
    docs = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")]
    items = [(7, "c"), (7, "c"), (None, "c")]
    assert ranked(spark, docs, items) == plain_ranking(docs, [(7, "c")])
    assert ranked(spark, [(1, None), (2, "")], items) == []
    assert ranked(spark, [], items) == [] and ranked(spark, docs, []) == []


def test_bounds_spare_decompression(spark):
    """A long list of a common term is opened only where a document with the rare term stands."""
    docs = [(i, "common other" if i % 2 else "common") for i in range(20_000)] + [(90_000 + i, "common rare rare") for i in range(10)]
    frame = spark.createDataFrame(docs, SCHEMA).coalesce(1)
    rows = {r.term: r for r in ranked_search.index(frame).collect()}
    penalty = ranked_search.penalties(rows[""].n_docs, rows[""].n_terms)
    lengths, ids = (np.frombuffer(x, "<i8") for x in (rows[""].blocks, rows[""].postings))
    lists = [ranked_search._List(rows[t].blocks, rows[t].postings, penalty(lengths), penalty, -(-len(ids) // ranked_search.BLOCK)) for t in ("common", "rare")]
    found, _ = ranked_search.best_of(lists, np.array([1, 5000]), ids, 10)
    assert found.tolist() == list(range(90_000, 90_010))
    assert len(lists[0].open) <= 2 < len(lists[0].blocks)


def test_numbers_are_packed_without_loss():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**40, 5])
    data, ends = terms.pack(values)
    assert terms.unpack(data).tolist() == values.tolist() and ends[-1] == len(data) and ends[2] == 3
    assert terms.unpack(terms.pack(values[:0])[0]).tolist() == []
