"""What changed between exports of users and games, and how sales moved around a change of the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import columns as C
from strata.operators.versions import latest_by_key
from strata.session import use_utc
from strata.sources.files import Extracts, read_extract

#: Columns whose edits are reported. The source doesn't maintain updated_at.
COMPARED = {"users": ("username", "email", "country", "balance"),
            "games": ("title", "developer_id", "genre_id", "price", "release_date", "platform", "is_active")}
VERSIONED = ("developer_id", "genre_id", "is_active", "platform", "price", "title")
DAYS = 30


def _as_text(value: Column, kind: T.DataType) -> Column:
    return F.array_join(value, ",") if isinstance(kind, T.ArrayType) else value.cast("string")


def changes(table: str, before: DataFrame, after: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows added, removed and edited between two exports of ``table`` that hold one version of each id.

    Ids compare ignoring case and copies count once. Values compare as stored; NULL equals NULL and differs from '' and []. An edit has a row for
    each column, with the old and new value as text.
    """
    def keyed(rows: DataFrame, name: str) -> DataFrame:
        values = [C.text_key(c).alias(c) if c == "developer_id" else F.col(c) for c in columns]
        return rows.select(C.text_key("id").alias("id"), F.struct(*values).alias(name)).dropDuplicates(["id"])

    both = keyed(before, "old").join(keyed(after, "new"), "id", "full_outer")
    nothing = F.lit(None).cast("string")
    entry = lambda change, column, old, new: F.struct(F.lit(change).alias("change"), F.lit(column).alias("column_name"), old.alias("old_value"), new.alias("new_value"))
    edits = F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
                             entry("edited", c, *(_as_text(F.col(f"{side}.{c}"), before.schema[c].dataType) for side in ("old", "new")))) for c in columns))
    found = (F.when(F.col("old").isNull(), F.array(entry("added", "", nothing, nothing)))
             .when(F.col("new").isNull(), F.array(entry("removed", "", nothing, nothing))).otherwise(F.filter(edits, lambda x: x.isNotNull())))
    return both.select(F.lit(table).alias("table_name"), "id", F.inline(found))


def dimension_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user and game that a later export added, removed or edited. Of a game's versions in the first export the current one counts."""
    use_utc(spark)
    now = {"users": Extracts(spark, source_dir)["users"],
           "games": latest_by_key(Extracts(spark, source_dir)["games"].withColumn("id", C.text_key("id")), "games")}
    parts = [changes(name, now[name], read_extract(spark, source_dir, name, f"{name}_later"), columns) for name, columns in COMPARED.items()]
    return reduce(DataFrame.unionByName, parts)


def change_effects(games: DataFrame, purchases: DataFrame, days: int = DAYS) -> DataFrame:
    """For every version of a game but its first: what changed, and the game's purchases in the ``days`` before and after.

    Changes and purchases meet on the game and a day, so a best seller's purchases are spread over many tasks and each is
    paired only with the changes near it.
    """
    versions = games.withColumn("game_id", C.text_key("id")).drop("id").distinct()
    order = Window.partitionBy("game_id").orderBy("updated_at")
    value = lambda c: C.text_key(c) if c == "developer_id" else F.col(c)
    # A struct, so that a NULL before isn't taken for no version before.
    before = F.lag(F.struct(*(value(c).alias(c) for c in VERSIONED))).over(order)
    changed = F.array_compact(F.array(*(F.when(~F.col(f"before.{c}").eqNullSafe(value(c)), F.lit(c)) for c in VERSIONED)))
    changes = versions.withColumn("before", before).where("before is not null").select(
        "game_id", F.col("updated_at").alias("changed_at"), changed.alias("changed"), F.col("before.price").alias("old_price"), F.col("price").alias("new_price"))
    span = F.expr(f"INTERVAL {24 * days} HOURS")
    day = lambda t: F.unix_date(F.to_date(t))
    near = changes.select("game_id", "changed_at", F.explode(F.sequence(day(F.col("changed_at") - span), day(F.col("changed_at") + span))).alias("day"))
    sold = purchases.withColumn("id", C.text_key("id")).dropDuplicates(["id"]).select(C.text_key("game_id").alias("game_id"), day("purchased_at").alias("day"), "purchased_at")
    at, change = F.col("purchased_at"), F.col("changed_at")
    counts = near.join(sold, ["game_id", "day"]).groupBy("game_id", "changed_at").agg(
        F.count_if((at >= change - span) & (at < change)).alias("purchases_before"), F.count_if((at >= change) & (at < change + span)).alias("purchases_after"))
    return changes.join(counts, ["game_id", "changed_at"], "left").na.fill(0, ["purchases_before", "purchases_after"])


def catalogue_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    extracts = Extracts(spark, source_dir)
    return change_effects(extracts["games"], extracts["purchases"])
