"""Differences between sources against comparing every term of every pair, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from strata.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, lang string, source string"


def every_term(docs, least, top=10):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    apart, rows = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang, counts in held.items():
        kept, sources = [t for t, n in counts.items() if n >= least], [s for l, s in uses if l == lang]

        def shares(n):
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n[t] for t in kept) + 2 * len(kept)) for t in kept}

        p, q = {s: shares(uses[lang, s]) for s in sources}, shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            rows += [(lang, s, "pair", name, -value, rank) for rank, (value, _, name) in enumerate(sorted(pairs), 1)]
            rows += [(lang, s, "term", name, -value, rank) for rank, (value, _, name) in enumerate(sorted(terms)[:top], 1)]
    return sorted(rows)


def made_up_docs():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ["x", "Y", "é", "漢", "", "zz"]]
    docs = []
    for i in range(700):
        lang, source = draw.choice("de fr fr fr".split()), draw.choice(["s1", "s1", "s1", "s2", "é", "z", "s10"])
        docs.append((" ".join(draw.choices(words, [1 / (1 + (k * 7 + len(source)) % 60) for k in range(60)], k=draw.randint(0, 60))), lang, source))
    return docs + [("a 1b2", None, None), (None, "fr", "silent"), ("b", "it", "lone"), ("b c", "en", "p"), ("c", "en", "r")] + docs[:20]


def compared(spark, docs, **how):
    return sorted(tuple(r) for r in source_divergence.audit(spark.createDataFrame(docs, SCHEMA).repartition(4), **how).collect())


def test_equals_comparing_every_term(spark, monkeypatch):
    docs = made_up_docs()
    assert compared(spark, docs) == every_term(docs, 10)
    # Small blocks, so that a task writes several runs and passes sums on early.
    monkeypatch.setattr(source_divergence, "RUN_ROWS", 50)
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 1000)
    monkeypatch.setattr(source_divergence, "PAIRS", 3)
    assert compared(spark, docs, least_docs=2, terms=3) == every_term(docs, 2, 3)


def test_tables_without_terms(spark):
    assert compared(spark, []) == []
    docs = [(None, "de", "a"), ("", "de", "b"), ("1 2", None, "a")]
    assert compared(spark, docs) == every_term(docs, 10) == [("de", "a", "pair", "b", 0, 1), ("de", "b", "pair", "a", 0, 1)]


def test_long_lists_of_a_term_may_span_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = made_up_docs()[:200]
        assert compared(spark, docs, least_docs=3) == every_term(docs, 3)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
