"""Source rules as table-wide jobs: defaults, generated keys and the declared checks.

The source database enforces its rules row by row on insert. Extracts arrive without that
guarantee, so each rule runs here as a job over a whole table and reports its violations; no
check changes or drops a row. Every check returns one row per distinct violation, with the
offending row's id lower-cased as ``row_key``. A NULL passes every rule except ``not_null`` and
``primary_key``, as in the source database.

Set-level rules (keys, unique values, references) aggregate on the key first, so hot keys are
combined inside each task before any shuffle, and only the violating keys travel back to the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import columns as C
from strata.operators.joins import JoinPolicy, fits_broadcast
from strata.sources.files import Extracts
from strata.tables import ALL_TABLES, BY_NAME

# ---- declared defaults

DEFAULTS = {
    "balance": lambda ts: F.lit(0).cast("decimal(12,2)"),
    "platform": lambda ts: C.empty_platforms(),
    "is_active": lambda ts: F.lit(True),
    "is_positive": lambda ts: F.lit(True),
    "discount_pct": lambda ts: F.lit(0).cast("smallint"),
    "currency": lambda ts: F.lit(C.DEFAULT_CURRENCY),
    "registered_at": lambda ts: C.run_time(ts),
    "created_at": lambda ts: C.run_time(ts),
    "updated_at": lambda ts: C.run_time(ts),
    "purchased_at": lambda ts: C.run_time(ts),
    "started_at": lambda ts: C.run_time(ts),
}


def apply_defaults(df: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """Fill columns the extract omits with the declared defaults; present columns stay as they are.

    An explicit NULL in a present column is never filled: it is a ``not_null`` violation.
    A column that is omitted and has no default is an error.
    """
    spec = BY_NAME[table]
    cols = []
    for f in spec.source.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name))
        elif f.name in DEFAULTS:
            cols.append(DEFAULTS[f.name](run_ts).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


# ---- generated keys

def assign_uuid(df: DataFrame, natural_key: list[str | Column], id_col: str = "id") -> DataFrame:
    """Give each row a name-based UUID derived from its natural key.

    The same natural key always gets the same id, run after run, and different keys get different
    ids (an MD5 of an unambiguous JSON encoding of the key; NULL parts encode as absent fields).
    """
    parts = [C.col(c).alias(f"k{i}") for i, c in enumerate(natural_key)]
    h = F.md5(F.to_json(F.struct(*parts)))
    uuid_text = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                            F.substring(h, 17, 4), F.substring(h, 21, 12))
    return df.select(uuid_text.alias(id_col), *[c for c in df.columns if c != id_col])


def session_natural_key() -> list[Column]:
    """A session is identified by its player, game and start instant (to the microsecond)."""
    return [C.text_key("user_id"), C.text_key("game_id"), F.unix_micros("started_at")]


def assign_serial(current: DataFrame, new_rows: DataFrame, order: tuple[str, ...] = ("slug", "name"),
                  id_col: str = "id") -> DataFrame:
    """Number new rows after the current maximum id, consecutively, in a fixed order.

    The order is a global sort (range partitioned), and ``zipWithIndex`` numbers the sorted rows
    across partitions without collecting them anywhere, so numbering repeats run after run.
    """
    start = current.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    ordered = new_rows.select(*[c for c in current.columns if c != id_col]).orderBy(*order)
    fields = ordered.schema.fields
    numbered = ordered.rdd.zipWithIndex().map(lambda r: (int(start) + r[1] + 1, *r[0]))
    schema = T.StructType([T.StructField(id_col, T.IntegerType())] + fields)
    added = current.sparkSession.createDataFrame(numbered, schema)
    return current.unionByName(added.select(current.columns))


# ---- checks

REQUIRED = {
    "genres": ["id", "name", "slug"],
    "developers": ["id", "name"],
    "users": ["id", "username", "email", "balance", "registered_at"],
    "games": ["id", "title", "developer_id", "genre_id", "price", "platform", "is_active",
              "created_at", "updated_at"],
    "purchases": ["id", "user_id", "game_id", "price_paid", "discount_pct", "currency",
                  "purchased_at"],
    "reviews": ["id", "user_id", "game_id", "rating", "is_positive", "created_at"],
    "game_sessions": ["id", "user_id", "game_id", "started_at"],
}

UNIQUE = {"genres": ["name", "slug"], "users": ["username", "email"]}
UNIQUE_PAIR_TABLES = ("purchases", "reviews")
RANGES = {"purchases": ("discount_pct", 0, 100), "reviews": ("rating", 1, 10)}

# References: (child table, column, parent table).
REFERENCES = [(spec.name, col, parent) for spec in ALL_TABLES for col, parent in spec.references]

# Declared type bounds: (table, column, kind, limit).
LENGTH_BOUNDS = [("developers", "country", 2), ("users", "country", 2), ("purchases", "currency", 3)]
AMOUNT_BOUNDS = [("games", "price", C.PRICE_LIMIT), ("purchases", "price_paid", C.PRICE_LIMIT),
                 ("users", "balance", C.BALANCE_LIMIT)]
UUID_COLUMNS = {
    "developers": ["id"], "users": ["id"], "games": ["id", "developer_id"],
    "purchases": ["id", "user_id", "game_id"], "reviews": ["id", "user_id", "game_id"],
    "game_sessions": ["id", "user_id", "game_id"],
}

def row_key(table: str) -> Column:
    return C.text_key(F.col("id").cast("string")) if BY_NAME[table].string_key \
        else F.col("id").cast("string")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose required column is NULL; an empty string or list is not NULL."""
    out = []
    for table, cols in REQUIRED.items():
        flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]))
        out.append(tables[table].select(F.lit(table).alias("table_name"),
                                        F.explode(flags).alias("rule"),
                                        row_key(table).alias("row_key")))
    return _union(out).distinct()


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more rows (copies included), and the NULL ids of a table if any."""
    out = []
    for spec in ALL_TABLES:
        keys = tables[spec.name].groupBy(row_key(spec.name).alias("row_key")).count()
        out.append(keys.where((F.col("count") > 1) | F.col("row_key").isNull()).select(
            F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"), "row_key",
            F.col("count").alias("rows")))
    return _union(out)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of a unique column held by more than one row, compared exactly as stored."""
    out = []
    for table, cols in UNIQUE.items():
        for c in cols:
            counts = tables[table].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).count()
            out.append(counts.where(F.col("count") > 1).select(
                F.lit(table).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), "value",
                F.col("count").alias("rows")))
    return _union(out)


def check_unique_pair(tables: dict[str, DataFrame]) -> DataFrame:
    """(user, game) pairs held by two or more distinct ids in purchases or reviews."""
    out = []
    for table in UNIQUE_PAIR_TABLES:
        df = tables[table].select(C.text_key("id").alias("id"), C.text_key("user_id").alias("user_id"),
                                  C.text_key("game_id").alias("game_id"))
        pairs = (df.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
                 .groupBy("user_id", "game_id").agg(F.countDistinct("id").alias("ids")))
        out.append(pairs.where(F.col("ids") > 1).select(
            F.lit(table).alias("table_name"), F.lit("unique:user_id,game_id").alias("rule"),
            "user_id", "game_id", "ids"))
    return _union(out)


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """Distinct non-NULL reference values that match no parent id (ids compare lower-cased)."""
    k = F.lower(F.col(column).cast("string"))
    values = child.where(F.col(column).isNotNull()).select(k.alias("k")).distinct()
    parents = parent.select(F.lower(F.col("id").cast("string")).alias("k")).distinct()
    if fits_broadcast(parent, policy.broadcast_rows):
        parents = F.broadcast(parents)
    return values.join(parents, "k", "left_anti")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """References whose non-NULL value matches no parent row (any version of the parent counts).

    One pass for all eight references: each child table is scanned once and lists its references
    as (column, parent, value); the distinct values (collapsed per task first) are anti-joined to
    every parent id in one join, and the orphan values, normally few, are joined back to the child
    rows; adaptive execution broadcasts them if they are small once they are known.
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for table, column, parent in REFERENCES:
        by_child.setdefault(table, []).append((column, parent))
    refs = _union([
        tables[table].select(
            F.lit(table).alias("table_name"), row_key(table).alias("row_key"),
            F.explode(F.array_compact(F.array(*[
                F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), F.lit(p).alias("parent"),
                                                      F.col(c).cast("string").alias("value")))
                for c, p in cols]))).alias("r"))
        .select("table_name", "row_key", "r.column", "r.parent", "r.value",
                F.lower("r.value").alias("k"))
        for table, cols in by_child.items()])
    parent_names = sorted({p for _, _, p in REFERENCES})
    parent_ids = _union([tables[p].select(F.lit(p).alias("parent"), F.lower(F.col("id").cast("string")).alias("k"))
                         for p in parent_names]).distinct()
    orphans = refs.select("parent", "k").distinct().join(parent_ids, ["parent", "k"], "left_anti")
    bad = refs.join(orphans, ["parent", "k"], "left_semi")
    return bad.select("table_name", F.concat(F.lit("foreign_key:"), F.col("column")).alias("rule"),
                      "row_key", "value").distinct()


def check_range(tables: dict[str, DataFrame]) -> DataFrame:
    """Discounts outside 0..100 and ratings outside 1..10, both ends allowed; NULL passes."""
    out = []
    for table, (c, lo, hi) in RANGES.items():
        out.append(tables[table].where(~F.col(c).between(lo, hi)).select(
            F.lit(table).alias("table_name"), F.lit(f"range:{c}").alias("rule"),
            row_key(table).alias("row_key"), F.col(c).cast("int").alias("value")))
    return _union(out).distinct()


def check_time_order(tables: dict[str, DataFrame]) -> DataFrame:
    """Sessions that end at or before they start; open sessions pass."""
    s = tables["game_sessions"]
    return s.where(F.col("ended_at") <= F.col("started_at")).select(
        F.lit("game_sessions").alias("table_name"), F.lit("ended_after_started").alias("rule"),
        row_key("game_sessions").alias("row_key"), "started_at", "ended_at").distinct()


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that would not fit the declared types: long codes, large amounts, malformed UUIDs.

    One scan per table: every rule of the table becomes an optional (rule, value) entry, and the
    entries that fire are exploded into violation rows.
    """
    rules: dict[str, list[tuple[Column, str, Column]]] = {}
    for table, c, n in LENGTH_BOUNDS:
        rules.setdefault(table, []).append((F.char_length(c) > n, f"type:{c}", F.col(c)))
    for table, c, limit in AMOUNT_BOUNDS:
        rules.setdefault(table, []).append(
            (F.abs(F.col(c)) > F.lit(limit).cast("decimal(12,2)"), f"type:{c}", F.col(c)))
    for table, cols in UUID_COLUMNS.items():
        for c in cols:
            rules.setdefault(table, []).append(
                (F.col(c).isNotNull() & ~C.is_uuid_text(c), f"type:{c}", F.col(c)))
    out = []
    for table, checks in rules.items():
        fired = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))
            for cond, rule, value in checks]))
        out.append(tables[table].select(row_key(table).alias("row_key"), F.explode(fired).alias("v"))
                   .select(F.lit(table).alias("table_name"), F.col("v.rule").alias("rule"), "row_key",
                           F.col("v.value").alias("value")))
    return _union(out).distinct()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


CHECKS = {
    "not_null": check_not_null,
    "primary_key": check_primary_key,
    "unique": check_unique,
    "unique_pair": check_unique_pair,
    "foreign_key": check_foreign_key,
    "range": check_range,
    "time_order": check_time_order,
    "type_bounds": check_type_bounds,
}


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule from every check, with each table's row count, in one plan."""
    parts = [fn(tables).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
             for fn in CHECKS.values()]
    violations = _union(parts)
    rows = _union([tables[s.name].groupBy().agg(F.count(F.lit(1)).alias("table_rows"))
                   .select(F.lit(s.name).alias("table_name"), "table_rows") for s in ALL_TABLES])
    return violations.join(F.broadcast(rows), "table_name").select(
        "table_name", "rule", "violations", "table_rows")


# ---- purchases quarantine

def purchase_reasons(tables: dict[str, DataFrame], policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """Every purchase row (copies included) with the sorted list of rules it breaks."""
    p = tables["purchases"].withColumn("_k", C.text_key("id")) \
        .withColumn("_u", C.text_key("user_id")).withColumn("_g", C.text_key("game_id"))
    row_rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED["purchases"]]
    c, lo, hi = RANGES["purchases"]
    row_rules.append(F.when(~F.col(c).between(lo, hi), F.lit(f"range:{c}")))
    row_rules.append(F.when(F.char_length("currency") > 3, F.lit("type:currency")))
    row_rules.append(F.when(F.abs("price_paid") > F.lit(C.PRICE_LIMIT).cast("decimal(12,2)"),
                            F.lit("type:price_paid")))
    for col_name in UUID_COLUMNS["purchases"]:
        row_rules.append(F.when(F.col(col_name).isNotNull() & ~C.is_uuid_text(col_name),
                                F.lit(f"type:{col_name}")))

    dup_ids = (p.groupBy("_k").count().where((F.col("count") > 1) | F.col("_k").isNull())
               .select("_k", F.lit(True).alias("_dup_id")))
    dup_pairs = (p.where(F.col("_u").isNotNull() & F.col("_g").isNotNull())
                 .groupBy("_u", "_g").agg(F.countDistinct("_k").alias("n"))
                 .where(F.col("n") > 1).select("_u", "_g", F.lit(True).alias("_dup_pair")))
    orphan_u = orphan_keys(p, "user_id", tables["users"], policy).select(
        F.col("k").alias("_u"), F.lit(True).alias("_orphan_u"))
    orphan_g = orphan_keys(p, "game_id", tables["games"], policy).select(
        F.col("k").alias("_g"), F.lit(True).alias("_orphan_g"))

    flagged = (p.join(dup_ids, p["_k"].eqNullSafe(dup_ids["_k"]), "left").drop(dup_ids["_k"])
               .join(dup_pairs, ["_u", "_g"], "left")
               .join(orphan_u, "_u", "left")
               .join(orphan_g, "_g", "left"))
    set_rules = [F.when(F.col("_dup_id"), F.lit("primary_key")),
                 F.when(F.col("_dup_pair"), F.lit("unique:user_id,game_id")),
                 F.when(F.col("_orphan_u"), F.lit("foreign_key:user_id")),
                 F.when(F.col("_orphan_g"), F.lit("foreign_key:game_id"))]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*(row_rules + set_rules)))))
    cols = [f.name for f in BY_NAME["purchases"].source.fields]
    return flagged.select(*cols, reasons.alias("reasons"))


# ---- jobs over the extracts of one export folder

def _extracts(spark: SparkSession, source_dir: str) -> Extracts:
    from strata.session import use_utc

    use_utc(spark)
    return Extracts(spark, source_dir)


def check_not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(_extracts(spark, source_dir))


def check_primary_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_primary_key(_extracts(spark, source_dir))


def check_unique_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(_extracts(spark, source_dir))


def check_unique_pair_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique_pair(_extracts(spark, source_dir))


def check_foreign_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_foreign_key(_extracts(spark, source_dir))


def check_range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_range(_extracts(spark, source_dir))


def check_time_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_time_order(_extracts(spark, source_dir))


def check_type_bounds_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_type_bounds(_extracts(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """All checks over the seven extracts in one job, written as a table and read back.

    ``out_dir`` must not exist yet: the report never replaces anything already there.
    """
    from strata.session import new_scratch_path

    path = out_dir or new_scratch_path(spark, "quality_report")
    violation_counts(_extracts(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split purchases into a clean table and a quarantine table with reasons.

    Writes ``<out>/purchases_clean`` (source columns) and ``<out>/purchases_quarantine`` (source
    columns plus ``reasons``); returns every source row once with its lower-cased id, whether it
    passed and its reasons. The split is written from one checkpointed plan so both tables come
    from the same evaluation.
    """
    from strata.session import new_scratch_path

    out = out_dir or new_scratch_path(spark, "quarantine")
    judged = purchase_reasons(_extracts(spark, source_dir))
    staged = f"{out}/judged"
    judged.write.parquet(staged)
    judged = spark.read.parquet(staged)
    cols = [f.name for f in BY_NAME["purchases"].source.fields]
    judged.where(F.size("reasons") == 0).select(*cols).write.parquet(f"{out}/purchases_clean")
    judged.where(F.size("reasons") > 0).write.parquet(f"{out}/purchases_quarantine")
    clean = spark.read.parquet(f"{out}/purchases_clean").select(
        C.text_key("id").alias("id"), F.lit(True).alias("passed"),
        F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(f"{out}/purchases_quarantine").select(
        C.text_key("id").alias("id"), F.lit(False).alias("passed"), "reasons")
    return clean.unionByName(bad)
