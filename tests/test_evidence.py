"""Reviews' evidence, loads under the declared rules and restated sales, against plain loops over the same rows."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helpers import ts, write_extracts
from strata.operators import evidence, quality
from strata.plans import constrained
from strata.plans.warehouse import Warehouse
from strata.sources.files import Extracts, read_extract
from strata.tables import GAME_SESSIONS, PURCHASES, REVIEWS
from test_rules import D1, G1, G2, U1, U2, shop

T = ts("2024-05-01 10:00:00")
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def plain_evidence(reviews, purchases, sessions):
    """The same answer by comparing each review with everything of its player."""
    low = lambda x: None if x is None else x.lower()
    reviews = {r.id.lower(): r for r in reviews}
    played, bought, authors = defaultdict(dict), defaultdict(list), defaultdict(set)
    for s in sessions:
        state = played[low(s.user_id), low(s.game_id)]
        old = state.get(s.id.lower())
        if old is None or old[1] is None or (s.ended_at is not None and s.ended_at > old[1]):
            state[s.id.lower()] = (s.started_at, s.ended_at)
    for p in purchases:
        bought[low(p.user_id), low(p.game_id)].append(p.purchased_at)
    text = lambda r: " ".join(unicodedata.normalize("NFC", (r.body or "").lower()).split())
    for r in reviews.values():
        authors[text(r)].add(low(r.user_id))
    found = {}
    for i, r in reviews.items():
        pair, zero = (low(r.user_id), low(r.game_id)), dt.timedelta(0)
        known = None not in pair
        time = sum((max(zero, min(end, r.created_at) - start) for start, end in played[pair].values() if end is not None), zero) if known else zero
        others = authors[text(r)] - {None, pair[0]} if text(r) else ()
        found[i] = (time // MINUTE, known and any(t <= r.created_at for t in bought[pair]), len(others))
    return found


def as_dict(df):
    rows = df.collect()
    assert len({r.review_id for r in rows}) == len(rows)
    return {r.review_id: (r.minutes, r.bought, r.same_text) for r in rows}


def test_evidence_equals_a_plain_loop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ex = Extracts(spark, folder)
    reviews = ex["reviews"].collect() + read_extract(spark, folder, "reviews", "reviews_later").collect()
    want = plain_evidence(reviews, ex["purchases"].collect(), ex["game_sessions"].collect())
    assert as_dict(evidence.review_evidence(spark, folder)) == want and any(m for m, _, _ in want.values()) and any(b for _, b, _ in want.values())


def test_evidence_of_odd_reviews(spark):
    """Reviews made up for the test: sessions that overlap, run past midnight, are open or end too early; texts that differ in form only."""
    review = lambda i, user, body, at=T, game=G1: (i, user, game, 5, body, True, at)
    reviews = [review("r1", U1.upper(), " Café  OK\n"), review("R1", U1.upper(), " Café  OK\n"), review("r2", U2, "café ok"), review("r3", None, "CAFÉ ok"),
               review("r4", U1, "cafe ok", T + 3 * DAY), review("r5", U1, " \t", T - DAY), review("r6", U1, None, game=None), review("r7", U2, "Cafe ok", T, G2)]
    session = lambda i, start, end, user=U1: (i, user, G1, start, end)
    sessions = [session("s1", T - 2 * DAY, T - DAY), session("s2", T - 90 * MINUTE, T + MINUTE), session("s3", T - 2 * MINUTE, None), session("s4", T - MINUTE, T - 5 * MINUTE),
                session("s5", T - DAY, T - DAY + dt.timedelta(seconds=59, microseconds=999_999)), session("s6", T - DAY, None), session("S6", T - DAY, T - DAY + MINUTE),
                session("s7", T - DAY, T, None), session("s8", T, T + MINUTE, U2)]
    sales = [(f"p{n}", user, G1, None, None, None, at) for n, (user, at) in enumerate([(U1, T), (U2.upper(), T + dt.timedelta(microseconds=1)), (None, T - DAY)])]
    frames = [spark.createDataFrame(rows, spec.source) for rows, spec in ((reviews, REVIEWS), (sales, PURCHASES), (sessions, GAME_SESSIONS))]
    got = as_dict(evidence.review_evidence_of(*frames))
    assert got == plain_evidence(*(f.collect() for f in frames))
    assert got["r1"] == (1440 + 90 + 1, True, 1) and got["r2"] == (0, False, 1) and got["r3"] == (0, False, 2) and got["r5"] == (1440, False, 0)
    assert evidence.review_evidence_of(*(f.limit(0) for f in frames)).count() == 0


def test_constrained_load_sorts_out_what_breaks_a_rule(spark, scratch):
    """A shop made up for the test. A game of an unknown genre is rejected, and so are its sales."""
    sale = lambda n, user, game, at, **new: tuple(({"id": f"52ab8e04-c3d1-4b6f-a9e8-7f14d06c39{n}", "user": user, "game": game, "price": Decimal("3.10"), "discount": 0,
                                                     "currency": "USD", "at": at} | new).values())
    rows = shop([sale(10, U1, G1.upper(), T - 200 * DAY), sale(11, U1, G1, T, currency="EURO"), sale(12, U2, G1, T), sale(13, U2, G1, T), sale(14, U2, G1, T - DAY, discount=101)])
    rows["genres"] += [(3, "Puzzle", "other"), (4, None, "racing")]
    rows["users"] += [(D1, "moss_lantern", "new@example.org", None, Decimal(0), ts("2023-09-01 00:00:00"))]
    counts = {r[0]: tuple(r)[1:] for r in constrained.load_constrained(Extracts(spark, write_extracts(spark, f"{scratch}/src", rows)), f"{scratch}/out").collect()}
    assert counts == {"genres": (2, 1, 1, 0), "developers": (1, 0, 0, 0), "users": (2, 0, 1, 0), "games": (1, 1, 0, 0),
                      "purchases": (2, 3, 2, 1), "reviews": (0, 0, 0, 0), "game_sessions": (1, 0, 0, 0)}
    why = {r.id[-2:]: (r.kind, r.reasons) for r in spark.read.parquet(f"{scratch}/out/rejected/purchases.parquet").collect()}
    assert why["01"] == ("repeated", ["unique:user_id,game_id"]) and why["13"] == ("repeated", ["unique:user_id,game_id"]) and why["02"] == ("orphaned", ["foreign_key:game_id"])
    assert why["11"] == ("invalid", ["type:currency"]) and why["14"] == ("invalid", ["range:discount_pct"]) and why["03"][0] == "invalid"


def test_constrained_load_passes_every_check_and_loses_no_row(spark, sf01, scratch):
    source = Extracts(spark, sf01)
    counts = constrained.load_constrained(source, f"{scratch}/out").collect()
    assert quality.violation_counts(Extracts(spark, f"{scratch}/out/accepted")).count() == 0
    for r in counts:
        assert r.accepted > 0 and sum(r[k] for k in constrained.KINDS) == len({str(x.id).lower() for x in source[r.table_name].select("id").collect()})


def test_constrained_load_stores_rows_as_compactly_as_the_warehouse(spark, scratch):
    constrained.load_constrained(Extracts(spark, write_extracts(spark, f"{scratch}/src", shop())), f"{scratch}/out")
    groups = [g for f in Path(f"{scratch}/out").rglob("*.parquet") if f.is_file() for m in [pq.ParquetFile(f).metadata] for g in map(m.row_group, range(m.num_row_groups))]
    assert {g.column(0).compression for g in groups} == {"ZSTD"}


def figures(wh, run):
    found = defaultdict(lambda: (0, Decimal("0.00")))
    for r in wh.read_mart("fact_purchases", run_ts=run).collect():
        n, paid = found[r.year_month, r.genre_name, r.user_country, r.currency]
        found[r.year_month, r.genre_name, r.user_country, r.currency] = (n + 1, paid + (r.price_paid or 0))
    return found
