"""What stands behind each review: time played and a purchase before it, and other accounts with the same text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import columns as C
from strata.operators.versions import latest_by_key
from strata.session import use_utc
from strata.sources.files import Extracts, read_extract

PAIR = ("user_id", "game_id")


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def plain_text(body: str) -> Column:
    """Text in lower case and composed form, with single spaces and none at the ends; NULL if nothing is left.

    Spark has no function that composes characters, so texts outside ASCII, and only those, pass through Python.
    """
    tidy = F.lower(F.regexp_replace(F.regexp_replace(body, r"(?U)\s+", " "), "^ | $", ""))
    other = F.when(tidy.rlike(r"[^\x00-\x7F]"), tidy)
    return F.nullif(F.coalesce(_composed(other), tidy), F.lit(""))


def _one_each(rows: DataFrame, table: str) -> DataFrame:
    return latest_by_key(rows.withColumns({c: C.text_key(c) for c in ("id", *PAIR)}), table)


def review_evidence_of(reviews: DataFrame, purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row a review: whole minutes played before it, whether the game was bought by then, and others with its text.

    Copies of an id count once, users and games compare ignoring case, and NULL matches nothing. At time t a closed
    session has given t - start while it runs and end - start afterwards. So each start and end adds to a count and
    an offset, and the time played by t is count * t + offset, from running sums. They run inside a day of one player's
    game and over its days, so no review is paired with sessions, and a busy account is spread over its days.
    """
    micros = lambda c: F.unix_micros(c).cast("decimal(20,0)")
    none, zero = F.lit(None), F.lit(0)

    def mark(at: str, running: Column = zero, offset: Column = zero, bought: Column = zero) -> Column:
        return F.struct(F.col(at).alias("at"), running.cast("bigint").alias("running"), offset.cast("decimal(20,0)").alias("offset"), bought.cast("bigint").alias("bought"))

    known = " and ".join(f"{c} is not null" for c in PAIR)
    played = _one_each(sessions, "game_sessions").where(known).where("ended_at > started_at").select(*PAIR, F.explode(F.array(
        mark("started_at", F.lit(1), -micros("started_at")), mark("ended_at", F.lit(-1), micros("ended_at")))).alias("m"))
    sold = purchases.where(known).select(*(C.text_key(c).alias(c) for c in PAIR), mark("purchased_at", bought=F.lit(1)).alias("m"))
    review = F.struct("id", F.sha2(plain_text("body"), 256).alias("text"), F.col("user_id").alias("author")).alias("review")
    written = _one_each(reviews, "reviews").select(*PAIR, mark("created_at").alias("m"), review)
    # Reviews without a player or game match nothing; their own ids spread them.
    unknown = F.col("user_id").isNull() | F.col("game_id").isNull()
    written = written.select(F.when(unknown, F.col("review.id")).otherwise(F.col("user_id")).alias("user_id"),
                             F.when(~unknown, F.col("game_id")).alias("game_id"), "m", "review")
    marks = written.unionByName(played.unionByName(sold).withColumn("review", none.cast(written.schema["review"].dataType))).select(
        *PAIR, F.unix_date(F.to_date("m.at")).alias("day"), "m.*", "review")

    sums = ("running", "offset", "bought")
    days = marks.where(known).groupBy(*PAIR, "day").agg(*(F.sum(c).alias(c) for c in sums))
    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(*PAIR, "day", *(F.sum(c).over(earlier).alias(f"{c}_before") for c in sums))
    # All marks of one instant count; a start or an end at t itself adds nothing to the time played by t.
    today = Window.partitionBy(*PAIR, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_then = marks.select(*PAIR, "day", "at", "review", *(F.sum(c).over(today).alias(c) for c in sums)).where("review is not null")
    joined = by_then.join(before, [*PAIR, "day"], "left")
    total = {c: F.col(c) + F.coalesce(f"{c}_before", zero) for c in sums}
    time = total["running"].cast("decimal(17,0)") * micros("at") + total["offset"]
    judged = joined.withColumn("played", time.cast("bigint")).select(
        "review.*", F.expr(f"played div {C.MICROS_PER_MINUTE}").alias("minutes"), (total["bought"] > 0).alias("bought"))

    # Texts that only one review has need no look at their authors.
    texts = _one_each(reviews, "reviews").select(F.sha2(plain_text("body"), 256).alias("text"), "user_id").where("text is not null")
    shared = texts.groupBy("text").agg(F.countDistinct("user_id").alias("authors"), F.count(F.lit(1)).alias("reviews")).where("reviews > 1")
    others = F.col("authors") - F.col("author").isNotNull().cast("bigint")
    return judged.join(shared, "text", "left").select(F.col("id").alias("review_id"), "minutes", "bought", F.coalesce(others, zero).alias("same_text"))


def review_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The evidence behind every review of the first and the later export."""
    use_utc(spark)
    ex = Extracts(spark, source_dir)
    reviews = ex["reviews"].unionByName(read_extract(spark, source_dir, "reviews", "reviews_later"))
    return review_evidence_of(reviews, ex["purchases"], ex["game_sessions"])
