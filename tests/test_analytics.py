"""Interval analytics against brute force, and sketches against exact answers and their bounds."""

import datetime as dt
import math
import random

from helpers import ts
from strata.operators import intervals


def _sessions(spark, n=400, seed=3):
    """Random sessions made up for the test: zero, negative, short and day-long lengths, open ones."""
    rnd = random.Random(seed)
    base = ts("2025-03-01 00:00:00")
    rows = []
    for i in range(n):
        start = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
        length = rnd.choice([0, -5, 1, 30, 600, 3600, 4 * 3600, 30 * 3600])
        end = None if rnd.random() < 0.1 else start + dt.timedelta(seconds=length)
        rows.append((f"s{i:04d}", f"u{rnd.randrange(6)}", rnd.choice(["g1", "g1", "g1", "g2", None]), start, end))
    # touching sessions must not overlap: one ends exactly when the next starts
    t = base + dt.timedelta(days=5)
    rows += [("t1", "u9", "g3", t, t + dt.timedelta(hours=1)),
             ("t2", "u9", "g3", t + dt.timedelta(hours=1), t + dt.timedelta(hours=2))]
    schema = "id string, user_id string, game_id string, started_at timestamp, ended_at timestamp"
    return rows, spark.createDataFrame(rows, schema)


def _closed(rows):
    return [r for r in rows if r[4] is not None and r[4] > r[3]]


def test_peak_concurrency_matches_sweep(spark):
    rows, df = _sessions(spark)
    want = {}
    for g in {r[2] for r in rows if r[2] is not None}:
        iv = [(r[3], r[4]) for r in _closed(rows) if r[2] == g]
        if not iv:
            continue
        best = (0, None)
        for s, _ in sorted(iv):
            cover = sum(1 for a, b in iv if a <= s < b)
            if cover > best[0]:
                best = (cover, s)
        want[g] = best
    got = {r["game_id"]: (r["peak"], r["peak_at"].replace(tzinfo=dt.timezone.utc))
           for r in intervals.peak_concurrency(df).collect()}
    assert got == want
    assert got["g3"][0] == 1


def test_overlapping_pairs_match_all_pairs(spark):
    rows, df = _sessions(spark)
    c = _closed([r for r in rows if r[1] is not None])
    want = set()
    for i, a in enumerate(c):
        for b in c[i + 1:]:
            if a[1] == b[1] and a[3] < b[4] and b[3] < a[4]:
                lo, hi = sorted([a[0], b[0]])
                secs = (min(a[4], b[4]) - max(a[3], b[3])).total_seconds()
                want.add((a[1], lo, hi, round(secs, 6)))
    got = {(r["user_id"], r["first_id"], r["second_id"], round(r["overlap_seconds"], 6))
           for r in intervals.overlapping_pairs(df).collect()}
    assert got == want


def test_running_at_instant(spark):
    rows, df = _sessions(spark)
    at = ts("2025-03-02 12:00:00")
    want = {}
    for r in rows:
        if r[2] is None or r[3] > at or (r[4] is not None and r[4] <= r[3]):
            continue
        if r[4] is None or r[4] > at:
            run, still = want.get(r[2], (0, 0))
            want[r[2]] = (run + 1, still + (r[4] is None))
    got = {r["game_id"]: (r["running"], r["still_open"]) for r in intervals.running_at(df, at).collect()}
    assert got == want
