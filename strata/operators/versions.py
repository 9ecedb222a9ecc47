"""Version handling over append-only tables: current version per key, exact copies, history.

Raw tables only ever grow: every run appends a full dimension snapshot and its fact increment.
``latest_by_key`` turns that history into one current row per key, which is what makes repeated
loads behave as upserts. It is a ``row_number() = 1`` window, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle on the key, so at most one row per key and map task moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.tables import GAME_SESSIONS, GAMES, LOADED_AT

# Preferred order inside one load. Rows that are equal in it are copies.
_WITHIN_LOAD = {
    GAME_SESSIONS.name: "ended_at",
    GAMES.name: "updated_at",
}


def version_order(df: DataFrame, table: str | None = None, stamp: str = LOADED_AT) -> list[Column]:
    """Latest load first, then the table's own preference.

    No other column takes part, so that a job reads and shuffles only the columns that it uses.
    """
    order = [stamp] if stamp in df.columns else []
    if table in _WITHIN_LOAD:
        order.append(_WITHIN_LOAD[table])
    return [F.col(c).desc_nulls_last() for c in order] or [F.lit(0)]


def latest_by_key(df: DataFrame, table: str | None = None, key: str = "id",
                  stamp: str = LOADED_AT) -> DataFrame:
    """One row per key: the version from the latest load, ties broken by the table's rule.

    Sessions prefer a closed state (then the later end) and games the greatest ``updated_at``
    within one load; exact copies collapse to one row. Ids are packed for the shuffle.
    """
    ids = C.text_keys(df)
    w = Window.partitionBy(key).orderBy(*version_order(df, table, stamp))
    newest = C.pack_keys(df, ids).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return C.unpack_keys(newest, ids)


#: Ids with several versions are told to all tasks by their hashes, up to so many; that takes some hundred megabytes.
MAX_REPEATED = 4_000_000


def current_stamps(df: DataFrame, stamp: Column) -> DataFrame:
    """The rows of those loads that can hold the latest version of any id. An earlier load that was repeated whole isn't read again.

    Only loads with as many rows after them as they have themselves can have been repeated. Ids are compared from the first of those on, so
    that an increment moves none of the ids of the large load before it.
    """
    loads = sorted(df.groupBy(stamp.alias("at")).count().collect())
    later = [sum(n for _, n in loads[i + 1:]) for i in range(len(loads))]
    since = next((at for (at, n), after in zip(loads, later) if n <= after), None)
    if since is None:
        return df
    newest = df.where(stamp >= since).select(C.pack_key("id").alias("id"), stamp.alias("at")).groupBy("id").agg(F.max("at").alias("at"))
    kept = [at for at, in newest.select("at").distinct().collect()]
    return df.where((stamp < since) | stamp.isin(kept))


def current_events(df: DataFrame, table: str, max_repeated: int = MAX_REPEATED) -> tuple[DataFrame, DataFrame]:
    """The rows of ``latest_by_key`` for an event table, most of whose ids have one version only.

    A first pass moves nothing but ids and finds those with several versions. Only their rows are shuffled then; all others stay where they
    are. If there are too many, all rows are. The second DataFrame is cached; unpersist it once the rows aren't needed any more.
    """
    rows = current_stamps(df, F.coalesce(F.unix_micros(LOADED_AT), F.lit(-1))).withColumn("_hash", F.xxhash64("id"))
    repeated = rows.groupBy("_hash").count().where("count > 1").select("_hash").persist()
    if repeated.count() > max_repeated:
        return latest_by_key(rows.drop("_hash"), table), repeated
    once, several = (rows.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once.unionByName(latest_by_key(several, table)), repeated


def export_dedup(df: DataFrame, id_columns: tuple[str, ...] = ("id", "user_id", "game_id")) -> DataFrame:
    """One copy of each identical row, ids lower-cased first; NULL equals NULL.

    A plain ``distinct`` over all columns: a hash aggregate with a map-side partial step, so
    repeated copies collapse before the shuffle.
    """
    cols = [C.text_key(c).alias(c) if c in id_columns else F.col(c) for c in df.columns]
    return df.select(cols).distinct()


def game_version_history(games: DataFrame) -> DataFrame:
    """Validity intervals of each game's catalogue versions.

    Identical copies count once; a version is valid from its ``updated_at`` to the next version's.
    Windows are per game, and a game has only a handful of versions.
    """
    versions = games.select(
        C.text_key("id").alias("game_id"), "title", "developer_id", "genre_id", "price",
        "release_date", "platform", "is_active", "created_at", "updated_at",
    ).distinct()
    w = Window.partitionBy("game_id").orderBy(F.col("updated_at").asc_nulls_first(),
                                               *[F.col(c) for c in ("title", "price", "is_active",
                                                                     "platform", "developer_id",
                                                                     "genre_id", "release_date",
                                                                     "created_at")])
    return versions.select(
        "game_id",
        F.row_number().over(w).alias("version"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
        "title", "price", "is_active", "platform",
    )
