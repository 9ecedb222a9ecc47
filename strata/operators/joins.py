"""Left lookup joins of a large fact to a dimension, safe for skewed keys.

The marts add user and game attributes to every event. A fact row must survive whether or not its
key matches, so these are left outer equi-joins on one key. Two things decide the plan:

* Size. A dimension is broadcast only after a count proves it has at most ``broadcast_rows``
  rows. The count is taken on an upper bound that is cheap to count (the uncollapsed input of a
  versioned table), so the check moves no rows.
* Skew. A few games and accounts carry a large share of all events. Above the broadcast bound the
  join shuffles on the key, which would send every row of a hot key to one task. Hot keys are
  found first with a one-pass frequent-items sketch; their fact rows get a salt from a hash of the
  row and their dimension rows are copied once per salt value, so one join on (key, salt) spreads
  each hot key over ``salt_buckets`` tasks. Rows with a NULL key are spread the same way: they can
  never match, and would otherwise all land in one task. The fact is read once.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import columns as C

DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_HOT_SHARE = 0.001  # a key is hot when it holds at least this share of the fact's rows
DEFAULT_SALT_BUCKETS = 64  # tasks a hot key is spread over


@dataclass(frozen=True)
class JoinPolicy:
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    hot_share: float = DEFAULT_HOT_SHARE
    salt_buckets: int = DEFAULT_SALT_BUCKETS


_checked: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def check_broadcast(frames: list[tuple[DataFrame, DataFrame]], max_rows: int) -> None:
    """Decide for several dimensions at once whether each may be broadcast.

    Each entry is ``(dimension, bound)``, where ``bound`` has at least as many rows as the
    dimension: for a table collapsed to one version per key, its uncollapsed input. Counting the
    bounds is a partial aggregation per task (Parquet answers it from footers), all in one job, and
    moves no rows. The answers are remembered per dimension DataFrame.
    """
    todo = [(df, b) for df, b in frames if max_rows not in _checked.get(df, {})]
    if not todo:
        return
    parts = [b.groupBy().count().select(F.lit(i).alias("i"), "count") for i, (_, b) in enumerate(todo)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = dict(union.collect())
    for i, (df, _) in enumerate(todo):
        _checked.setdefault(df, {})[max_rows] = counts.get(i, 0) <= max_rows


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` may be broadcast; counts ``df`` itself unless a bound was checked before."""
    if max_rows not in _checked.get(df, {}):
        check_broadcast([(df, df)], max_rows)
    return _checked[df][max_rows]


def hot_keys(fact: DataFrame, key: str, share: float) -> list:
    """Keys holding at least ``share`` of the non-NULL keys, from one pass with bounded memory.

    A frequent-items sketch tracks ``8 / share`` candidates (count error below 3.5 / (8 / share)
    of the rows, i.e. under half the threshold) and reports at most ``2 / share`` keys, so the
    list brought to the driver is bounded by the policy, never by the data.
    """
    k = int(2 / share)
    tracked = int(8 / share)
    top = fact.sparkSession.sql(
        f"SELECT count(k) AS n, approx_top_k(k, {k}, {tracked}) AS top FROM {{f}}",
        f=fact.select(F.col(key).alias("k"))).first()
    if not top or not top["n"]:
        return []
    threshold = share * top["n"]
    return [t["item"] for t in top["top"] if t["count"] >= threshold]


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str = "id",
           policy: JoinPolicy = JoinPolicy(), key_source: DataFrame | None = None) -> DataFrame:
    """``fact LEFT JOIN dim ON fact[fact_key] = dim[dim_key]``; the dimension's key is dropped.

    ``dim`` must hold one row per key (collapse versions first), so no fact row is multiplied.
    ``key_source`` may name a cheaper DataFrame with the same key distribution as the fact (its
    uncollapsed input) on which to look for hot keys.
    """
    attrs = [c for c in dim.columns if c != dim_key]
    clash = set(attrs) & set(fact.columns)
    if clash:
        raise ValueError(f"dimension columns {sorted(clash)} already exist in the fact")
    right = dim.withColumnRenamed(dim_key, "_dim_key")
    if fits_broadcast(dim, policy.broadcast_rows):
        cond = F.col(fact_key) == F.col("_dim_key")
        return fact.join(F.broadcast(right), cond, "left").drop("_dim_key")

    buckets = policy.salt_buckets
    hot = hot_keys(key_source if key_source is not None else fact, fact_key, policy.hot_share)
    spread = F.col(fact_key).isNull()
    if hot:
        spread = spread | F.col(fact_key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn("_salt", F.when(spread, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    copies = F.array(F.lit(0).cast("long"))
    if hot:
        every = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
        copies = F.when(F.col("_dim_key").isin(hot), every).otherwise(copies)
    salted_dim = right.withColumn("_dim_salt", F.explode(copies))
    ids = C.text_keys(fact)
    salted_fact = C.pack_keys(salted_fact, ids)
    salted_dim = C.pack_keys(salted_dim, ["_dim_key"] if fact_key in ids else [])
    cond = (F.col(fact_key) == F.col("_dim_key")) & (F.col("_salt") == F.col("_dim_salt"))
    return C.unpack_keys(salted_fact.join(salted_dim, cond, "left").drop("_dim_key", "_salt", "_dim_salt"), ids)
