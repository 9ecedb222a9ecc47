"""Accounts and what they have in common: profiles, linked accounts, and games with the same buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.operators import components
from strata.plans.views import marts_of
from strata.session import stored, use_utc
from strata.sources.files import Extracts

#: Games of one buyer that are paired with each other in one piece.
PIECE = 200


def link_accounts(users: DataFrame) -> DataFrame:
    """Each account with its group: those that share an email or a username, directly or through others.

    Values compare in lower case without white space at the ends; empty ones link nobody. All accounts with a value hang on the smallest of them,
    so a value that many share makes no pairs.
    """
    tidy = lambda c: F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "")
    values = F.array(*(F.struct(F.lit(c).alias("kind"), tidy(c).alias("value")) for c in ("email", "username")))
    held = users.select(C.text_key("id").alias("id"), F.inline(values)).where("value != ''").distinct()
    first = held.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    groups = components.connected(held.join(first, ["kind", "value"]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    grouped = users.select(C.text_key("id").alias("id")).distinct().join(groups, "id", "left").select(F.col("id").alias("user_id"), F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "accounts")


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_accounts(Extracts(spark, source_dir)["users"])


def bought_together(purchases: DataFrame, most: int = 10) -> DataFrame:
    """For each game the ``most`` others whose buyers overlap most with its own: shared buyers over all buyers of either.

    All buyers count. The games of a heavy buyer are cut into pieces, and each two pieces are paired by themselves.
    """
    owned = purchases.select(C.text_key("id").alias("id"), C.text_key("user_id").alias("user_id"), C.text_key("game_id").alias("game_id")).dropDuplicates(["id"])
    owned = stored(owned.where("user_id is not null and game_id is not null").select("user_id", "game_id").distinct(), "owned-games")
    pieces = owned.groupBy("user_id").agg(F.ceil(F.count("*") / PIECE).alias("pieces")).where("pieces > 1")
    cut = owned.join(pieces, "user_id", "left").na.fill(1, ["pieces"]).withColumn("piece", F.pmod(F.xxhash64("game_id"), "pieces"))
    every = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)))
    one = every.select("user_id", F.col("piece").alias("p"), F.col("other").alias("q"), F.col("game_id").alias("one"))
    two = every.select("user_id", F.col("other").alias("p"), F.col("piece").alias("q"), F.col("game_id").alias("two"))
    shared = one.join(two, ["user_id", "p", "q"]).where("one < two").groupBy("one", "two").agg(F.count("*").alias("shared"))
    buyers = owned.groupBy("game_id").agg(F.count("*").alias("n"))
    known = shared.join(buyers.toDF("one", "n_one"), "one").join(buyers.toDF("two", "n_two"), "two")
    known = known.withColumn("similarity", F.col("shared") / (F.col("n_one") + F.col("n_two") - F.col("shared")))
    side = lambda a, b: F.struct(F.col(a).alias("game_id"), F.col(b).alias("other_game_id"))
    sides = known.select("shared", "similarity", F.inline(F.array(side("one", "two"), side("two", "one"))))
    rank = F.row_number().over(Window.partitionBy("game_id").orderBy(F.desc("similarity"), "other_game_id"))
    return sides.withColumn("rank", rank).where(F.col("rank") <= most).select("game_id", "rank", "other_game_id", "shared", "similarity")


def games_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return bought_together(Extracts(spark, source_dir)["purchases"])


def profiles(current: dict[str, DataFrame]) -> DataFrame:
    """One row a player from the current users, purchases, reviews and game_sessions; accounts without events and events without an account included.

    Events are summed up by player and game first, so that a busy player's rows shrink before they meet. The top game is one that was played.
    """
    none, zero, one = F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def events(table: str, at: str, game: Column, **counts: Column) -> DataFrame:
        return current[table].where("user_id is not null").select("user_id", game.alias("game_id"), F.col(at).alias("at"),
                                                                   *(counts.get(c, zero).cast("bigint").alias(c) for c in ("sessions", "minutes", "purchases", "reviews")))

    acts = (events("game_sessions", "started_at", F.col("game_id"), sessions=one, minutes=F.coalesce("duration_min", F.lit(0)))
            .unionByName(events("purchases", "purchased_at", F.col("game_id"), purchases=one)).unionByName(events("reviews", "created_at", none, reviews=one)))
    sums = [F.sum(c).alias(c) for c in ("sessions", "minutes", "purchases", "reviews")]
    by_game = acts.groupBy("user_id", "game_id").agg(F.min("at").alias("first_seen"), F.max("at").alias("last_seen"), *sums)
    played = F.when((F.col("sessions") > 0) & F.col("game_id").isNotNull(), F.struct((-F.col("minutes")).alias("m"), "game_id"))
    totals = by_game.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *sums,
                                            F.count("game_id").alias("games"), F.min(played).alias("top"))
    paid = current["purchases"].where("user_id is not null").groupBy("user_id", F.coalesce("currency", F.lit("?")).alias("currency")).agg(
        F.coalesce(C.money_sum("price_paid"), F.lit(0)).cast("decimal(22,2)").cast("string").alias("paid"))
    spend = paid.groupBy("user_id").agg(F.array_sort(F.collect_list(F.concat_ws(" ", "currency", "paid"))).alias("spend"))
    users = current["users"].select(F.col("id").alias("user_id"), "country", "registered_at")
    counts = ("sessions", "minutes", "purchases", "reviews", "games")
    return users.join(totals, "user_id", "full_outer").join(spend, "user_id", "left").select(
        "user_id", C.or_empty("country").alias("country"), "registered_at", "first_seen", "last_seen", *(F.coalesce(c, zero).alias(c) for c in counts),
        F.col("top.game_id").alias("top_game"), F.coalesce("spend", F.array().cast("array<string>")).alias("spend"))


def player_profile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    use_utc(spark)
    return profiles(marts_of(spark, source_dir, warehouse).current)
