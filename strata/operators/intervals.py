"""Questions about sessions as time intervals: what runs at an instant, peak concurrency, overlaps.

A best-selling game holds a tenth of all sessions and a heavy account a hundredth, so nothing
here partitions by game or player alone. Time is cut into hour buckets and the work is
partitioned by (key, hour): per-bucket partial results are small and are combined per key in a
second, tiny step. Every session considered here is closed, with ``ended_at > started_at``, and
covers the half-open interval ``[started_at, ended_at)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.plans.views import marts_of
from strata.session import as_utc

DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 20, 0, 0, tzinfo=dt.timezone.utc)


def closed_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("started_at")))


def running_at(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per game: sessions running at ``as_of`` and how many of those are still open."""
    t = F.lit(as_of).cast("timestamp")
    never_ran = F.col("ended_at").isNotNull() & (F.col("ended_at") <= F.col("started_at"))
    running = sessions.where(F.col("game_id").isNotNull() & (F.col("started_at") <= t) & ~never_ran
                             & (F.col("ended_at").isNull() | (F.col("ended_at") > t)))
    return running.groupBy("game_id").agg(F.count(F.lit(1)).alias("running"),
                                          F.count(F.when(F.col("ended_at").isNull(), True)).alias("still_open"))


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per game, the most sessions running at one instant, and the first instant it happened.

    A sweep over +1 (start) and -1 (end) events, ends before starts at the same instant so that
    touching sessions do not overlap. The running sum is taken per (game, hour) and shifted by the
    net change of the game's earlier hours, which is a window over one row per game and hour.
    """
    s = closed_sessions(sessions).where(F.col("game_id").isNotNull())
    events = (s.select("game_id", F.col("started_at").alias("ts"), F.lit(1).alias("d"))
              .unionByName(s.select("game_id", F.col("ended_at").alias("ts"), F.lit(-1).alias("d")))
              .withColumn("hour", F.date_trunc("hour", "ts")))
    w = (Window.partitionBy("game_id", "hour").orderBy("ts", "d")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = events.withColumn("cov", F.sum("d").over(w))
    per_hour = local.groupBy("game_id", "hour").agg(
        F.max(F.struct("cov", F.negative(F.unix_micros("ts")).alias("neg"), "ts")).alias("m"),
        F.sum("d").alias("net"))
    before = (Window.partitionBy("game_id").orderBy("hour")
              .rowsBetween(Window.unboundedPreceding, -1))
    shifted = per_hour.withColumn("offset", F.coalesce(F.sum("net").over(before), F.lit(0)))
    best = shifted.groupBy("game_id").agg(F.max(F.struct(
        (F.col("offset") + F.col("m.cov")).alias("peak"), F.col("m.neg").alias("neg"),
        F.col("m.ts").alias("ts"))).alias("b"))
    return best.select("game_id", F.col("b.peak").cast("bigint").alias("peak"), F.col("b.ts").alias("peak_at"))


def overlapping_pairs(sessions: DataFrame) -> DataFrame:
    """Pairs of one player's sessions that overlap in time, each pair once.

    A range join through hour buckets: each session is listed under every hour it covers, and
    meets the sessions of the same player that start in one of those hours. Only pairs that
    really overlap are produced; no player's sessions are paired all against all.
    """
    s = closed_sessions(sessions).where(F.col("user_id").isNotNull()).select(
        "user_id", "id", "started_at", "ended_at")
    a = s.select("user_id", F.col("id").alias("a_id"), F.col("started_at").alias("a_start"),
                 F.col("ended_at").alias("a_end"),
                 F.explode(F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", "ended_at"),
                                      F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    b = s.select("user_id", F.col("id").alias("b_id"), F.col("started_at").alias("b_start"),
                 F.col("ended_at").alias("b_end"), F.date_trunc("hour", "started_at").alias("hour"))
    first = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id")))
    j = a.join(b, ["user_id", "hour"]).where(first & (F.col("b_start") < F.col("a_end")))
    return j.select(
        "user_id",
        F.least("a_id", "b_id").alias("first_id"),
        F.greatest("a_id", "b_id").alias("second_id"),
        C.seconds_between("b_start", F.least("a_end", "b_end")).alias("overlap_seconds"))


# ---- jobs over the extracts of one export folder


def open_sessions_as_of(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime | str = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    return running_at(marts_of(spark, source_dir, warehouse).current["game_sessions"], as_utc(as_of))


def concurrent_players_peak(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return peak_concurrency(marts_of(spark, source_dir, warehouse).current["game_sessions"])


def overlapping_user_sessions(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    return overlapping_pairs(marts_of(spark, source_dir, warehouse).current["game_sessions"])
