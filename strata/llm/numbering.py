"""Gapless numbers within groups of any size, without sorting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import tables

#: Rows that one task numbers, about.
AT_ONCE = 50_000


def numbered(rows: DataFrame, group: str, by: Column, name: str) -> DataFrame:
    """Adds `name`: each row's place from 0 among those of its group, in the order of a hash of `by`.

    `group` holds no nulls. The hash's leading bits cut every group into even slices; each slice is numbered
    by itself and moved by the sizes of those before it. So the order doesn't depend on the number of slices,
    which follows that of the rows. Equal rows may stand in either order.
    """
    order, part, before, own = (tables.fresh(x, rows) for x in ("order", "part", "before", "own_group"))
    bits = max(1, math.ceil(math.log2(max(1, rows.count() / AT_ONCE))))
    rows = rows.withColumn(order, F.xxhash64(by)).withColumn(part, F.shiftright(F.col(order), 64 - bits))
    sizes = rows.groupBy(F.col(group).alias(own), part).agg(F.count("*").alias("n")).select(
        own, F.col(part).alias("its_part"), (F.sum("n").over(Window.partitionBy(own).orderBy(part)) - F.col("n")).alias(before))
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(order)) - 1
    joined = rows.withColumn(name, place).join(sizes, (F.col(group) == F.col(own)) & (F.col(part) == F.col("its_part")))
    return joined.withColumn(name, F.col(name) + F.col(before)).drop(order, part, before, own, "its_part")
