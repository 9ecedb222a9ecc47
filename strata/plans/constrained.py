"""Loading the exports as a database that enforces every declared rule would: what it accepts, what it rejects, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.operators import quality
from strata.operators.versions import latest_by_key
from strata.plans.warehouse import WRITE_OPTIONS
from strata.session import new_scratch_path, use_utc
from strata.sources.files import Extracts
from strata.tables import ALL_TABLES, BY_NAME, TableSpec

KINDS = ("accepted", "invalid", "repeated", "orphaned")
#: Which of two rows with the same unique value came first; ties go to the smaller id.
ARRIVAL = {"users": "registered_at", "purchases": "purchased_at", "reviews": "created_at"}


def _rules(broken: list[tuple[Column, str]]) -> Column:
    """The names of the rules whose condition holds."""
    return F.array_compact(F.array(*(F.when(bad, F.lit(rule)) for bad, rule in broken))) if broken else F.array().cast("array<string>")


def own_faults(table: str) -> Column:
    """The rules on single rows that a row breaks: required values, types, ranges and the order of times."""
    broken = [(F.col(c).isNull(), f"not_null:{c}") for c in quality.REQUIRED[table]]
    broken += [(F.char_length(c) > n, f"type:{c}") for t, c, n in quality.LENGTH_BOUNDS if t == table]
    broken += [(F.abs(c) > F.lit(limit).cast("decimal(12,2)"), f"type:{c}") for t, c, limit in quality.AMOUNT_BOUNDS if t == table]
    broken += [(~C.is_uuid_text(c), f"type:{c}") for c in quality.UUID_COLUMNS.get(table, ())]
    if table in quality.RANGES:
        c, low, high = quality.RANGES[table]
        broken.append((~F.col(c).between(low, high), f"range:{c}"))
    if table == "game_sessions":
        broken.append((F.col("ended_at") <= F.col("started_at"), "ended_after_started"))
    return _rules(broken)


def one_per_id(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The current row of each id, with ids and references in lower case."""
    keys = ["id", *(c for c, _ in spec.references)]
    return latest_by_key(rows.withColumns({c: C.text_key(c) for c in keys if rows.schema[c].dataType.typeName() == "string"}), spec.name)


def judge(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame]) -> DataFrame:
    """Adds `kind`, one of KINDS, and `reasons` to one row per id; ``accepted`` holds the accepted rows of the tables referred to.

    Only values that several rows share, and references that lead nowhere, are joined back to the rows. Both are found
    from distinct values, so a value or reference that very many rows hold shrinks in every task before it moves.
    """
    rows = rows.withColumn("faults", own_faults(spec.name))
    valid = rows.where(F.size("faults") == 0)
    unique = [[c] for c in quality.UNIQUE.get(spec.name, ())] + ([["user_id", "game_id"]] if spec.name in quality.UNIQUE_PAIR_TABLES else [])
    arrival = [ARRIVAL[spec.name]] if spec.name in ARRIVAL else []
    repeats, orphans = [], []
    for n, columns in enumerate(unique):
        first = valid.groupBy(*columns).agg(F.min(F.struct(*arrival, "id"))["id"].alias(f"first_{n}"), F.count(F.lit(1)).alias("rows"))
        rows = rows.join(first.where("rows > 1").drop("rows"), columns, "left")
        repeats.append((F.col(f"first_{n}") != F.col("id"), f"unique:{','.join(columns)}"))
    for column, parent in spec.references:
        known = accepted[parent].select(F.col("id").alias(column))
        missing = valid.select(column).distinct().join(known, column, "left_anti").withColumn(f"no_{column}", F.lit(True))
        rows = rows.join(missing, column, "left")
        orphans.append((F.col(f"no_{column}"), f"foreign_key:{column}"))
    found = F.array(F.struct(F.lit("invalid").alias("kind"), F.col("faults").alias("reasons")), *(
        F.struct(F.lit(kind).alias("kind"), _rules(broken).alias("reasons")) for kind, broken in (("repeated", repeats), ("orphaned", orphans))),
        F.struct(F.lit("accepted").alias("kind"), F.array().cast("array<string>").alias("reasons")))
    first = F.get(F.filter(found, lambda x: (F.size(x["reasons"]) > 0) | (x["kind"] == "accepted")), F.lit(0))
    return rows.withColumn("verdict", first).select(*spec.columns, "verdict.*")


def load_constrained(tables: dict[str, DataFrame] | Extracts, out: str) -> DataFrame:
    """Writes what the declared rules let in and what they keep out; returns the number of rows of each kind by table.

    ``<out>/accepted`` is a folder of extracts like the source, in which every check finds nothing. ``<out>/rejected`` has
    the other rows of each table with their kind and reasons. A row that breaks a rule by itself is invalid. Of the others,
    all but the first with a unique value are repeated. What then refers to a row that is missing or rejected is orphaned.
    Copies and older versions of an id aren't counted. ``out`` must be new.
    """
    accepted, counts = {}, []
    for spec in ALL_TABLES:  # a table comes after those that it refers to
        judged = judge(one_per_id(tables[spec.name], spec), spec, accepted)
        spark, path = judged.sparkSession, f"{out}/judged/{spec.name}"
        judged.write.options(**WRITE_OPTIONS).parquet(path)
        judged = spark.read.schema(judged.schema).parquet(path)
        good = f"{out}/accepted/{spec.name}.parquet"
        judged.where("kind = 'accepted'").select(*spec.columns).write.options(**WRITE_OPTIONS).parquet(good)
        judged.where("kind != 'accepted'").write.options(**WRITE_OPTIONS).parquet(f"{out}/rejected/{spec.name}.parquet")
        accepted[spec.name] = spark.read.schema(BY_NAME[spec.name].source).parquet(good)
        counts.append(judged.agg(*(F.count_if(F.col("kind") == k).alias(k) for k in KINDS)).select(F.lit(spec.name).alias("table_name"), *KINDS))
    return reduce(DataFrame.unionByName, counts)


def constrained_source_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    return load_constrained(Extracts(spark, source_dir), out_dir or new_scratch_path(spark, "constrained"))
