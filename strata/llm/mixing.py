"""Interleaving sources at target weights by proportionate fair scheduling, with DataFrame functions alone.

Documents go out in blocks of one source. A source with weight w may send its k-th block from slot
(k - 1) / w on and must have sent it by slot k / w. Sending the due blocks with the earliest deadlines first
keeps every source less than one block away from its share. That is done twice: for rounds of a thousand
slots, from the exact weights' running totals, and for the slots inside each round, from its whole numbers of
blocks. So a source is less than one block away at the end of each round and less than two inside, however
long the sequence is, and a small source may skip rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import tables
from strata.llm.numbering import numbered

BLOCK = 16
SLOTS = 1000
#: Weights grow with this power of a source's documents, if none are given; below 1 it favours small sources.
POWER = 0.5
#: A schedule of so many blocks, some 50 bytes each, is sent to all executors; a longer one is joined by shuffling.
MOST_BROADCAST = 500_000
ROWS_PER_FILE = 20_000


def _totals(sources: Column, rounds: Column) -> Column:
    """The blocks that each source has sent before each round and after the last one, for an array of sources with their `share`."""

    def after(sent: Column, slots: Column) -> Column:
        def urgency(x: Column, i: Column) -> Column:
            share = x["of"]["share"]
            return F.struct((x["sent"] >= F.ceil(share * slots)).alias("early"), ((x["sent"] + 1) / share).alias("deadline"), i.alias("i"))

        def fill(owed: Column) -> Column:
            free = slots - F.aggregate(owed["sent"], F.lit(0).cast("bigint"), lambda n, x: n + x)
            last = F.get(F.array_sort(F.transform(owed, urgency)), (free - 1).cast("int"))
            return F.transform(F.array(last), lambda cut: F.transform(
                owed, lambda x, i: x["sent"] + F.when(urgency(x, i) <= cut, 1).otherwise(0).cast("bigint")))[0]

        owed = F.transform(F.arrays_zip(sources.alias("of"), sent.alias("sent")), lambda x: F.struct(
            x["of"].alias("of"), F.greatest(x["sent"], F.floor(x["of"]["share"] * slots)).alias("sent")))
        return F.transform(F.array(owed), fill)[0]

    start = F.array(F.transform(sources, lambda _: F.lit(0).cast("bigint")))
    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), rounds), start, lambda all_, n: F.array_append(all_, after(F.element_at(all_, -1), n * SLOTS)))


def _round_of_slots(sources: Column) -> Column:
    """The source number sent in each slot of one round, for an array of sources with their `slots`, at least one each."""
    total = F.aggregate(sources, F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x["slots"])

    def send(state: Column, slot: Column) -> Column:
        due = F.transform(F.arrays_zip(sources.alias("of"), state["sent"].alias("sent")), lambda x, i: F.when(
            x["sent"] * total < (slot + 1) * x["of"]["slots"],
            F.struct(F.ceil((x["sent"] + 1) * total / x["of"]["slots"]).alias("deadline"), i.alias("i"))))
        chosen = F.array_min(due)["i"]
        return F.struct(F.transform(state["sent"], lambda n, i: F.when(i == chosen, n + 1).otherwise(n)).alias("sent"),
                        F.array_append(state["order"], chosen).alias("order"))

    start = F.struct(F.transform(sources, lambda _: F.lit(0).cast("bigint")).alias("sent"), F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), total - 1), start, send, lambda state: state["order"])


def schedule(sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """All blocks, from rows of source, documents and weight: source, number in it, slot and the first document's position.

    Sources without a positive weight share one slot in a thousand.
    """
    given = F.when(F.col("weight") > 0, F.col("weight"))
    total = sizes.agg(F.coalesce(F.sum(given), F.lit(0.0)).alias("sum"), F.count_if(given.isNull()).alias("without"),
                      F.collect_list(F.struct("source", "documents", given.alias("weight"))).alias("all")).where("size(all) > 0")
    # Without any weight all sources are equal.
    spare = F.when(F.col("sum") > 0, F.col("sum") / (SLOTS - 1)).otherwise(1.0)
    whole = F.col("sum") + F.when(F.col("without") > 0, spare).otherwise(0.0)
    sources = total.select(F.array_sort(F.transform("all", lambda x: F.struct(
        x["source"].alias("source"), x["documents"].alias("documents"),
        (F.coalesce(x["weight"], spare / F.greatest("without", F.lit(1))) / whole).alias("share")))).alias("sources"))
    rounds = F.array_max(F.transform("sources", lambda x: F.ceil((F.ceil(x["documents"] / block) + 1) / x["share"] / SLOTS)))
    totals = sources.select("sources", _totals(F.col("sources"), rounds).alias("totals"))
    each = totals.select("sources", F.posexplode(F.transform(F.slice("totals", F.lit(1), F.size("totals") - 1), lambda x, i: F.struct(
        x.alias("sent"), F.get("totals", i + 1).alias("then")))).alias("turn", "at"))
    ways = F.arrays_zip(F.col("sources").alias("of"), F.col("at.sent").alias("sent"), F.col("at.then").alias("then"))
    before = F.aggregate(ways, F.lit(0).cast("bigint"), lambda n, x: n + F.least(x["of"]["documents"], block * x["sent"]))
    # A source that has run out has no slots any more.
    going = F.filter(F.transform(ways, lambda x: F.struct(
        x["of"]["source"].alias("source"), x["of"]["documents"].alias("documents"), x["sent"].alias("sent"), (x["then"] - x["sent"]).alias("slots"))),
        lambda x: (x["slots"] > 0) & (x["sent"] * block < x["documents"]))
    turns = each.select("turn", before.alias("before"), going.alias("going")).where("size(going) > 0")
    # With a number given, Spark doesn't merge the rounds, which are small but costly, into one task.
    turns = turns.repartition(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "turn")
    slots = turns.select("turn", "before", "going", F.posexplode(_round_of_slots(F.col("going"))).alias("slot", "i")).select(
        "turn", "before", "slot", F.col("going")[F.col("i")].alias("of"))
    number = F.col("of.sent") + F.row_number().over(Window.partitionBy("turn", "of.source").orderBy("slot")) - 1
    size = F.greatest(F.lit(0), F.least(F.lit(block), F.col("of.documents") - block * F.col("number")))
    return slots.withColumn("number", number).withColumn("size", size).select(
        F.col("of.source").alias("source"), "number", (F.col("turn").cast("bigint") * SLOTS + F.col("slot")).alias("slot"), "size",
        (F.col("before") + F.sum("size").over(Window.partitionBy("turn").orderBy("slot")) - F.col("size")).alias("first")).where("size > 0").drop("size")


def mix(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", key: str = "doc_id", block: int = BLOCK) -> DataFrame:
    """Adds a struct `mixed` to every row: source, block, slot and position, in place of a column of that name.

    `weights` has source and weight; sources that it lacks share one slot in a thousand. Without it, weights
    follow the square root of the sources' sizes. A null source is a source with the name ''. position runs from 0
    without gaps, in an order that keeps every source within two blocks of its share; inside a source the order
    is random, but always the same. A source that runs out leaves its slots to the others, which go on in
    proportion. Every row stays, once.
    """
    name, place, plan = (tables.fresh(x, docs) for x in ("source_name", "place", "plan"))
    columns = [c for c in docs.columns if c != "mixed"]
    docs = docs.withColumn(name, F.coalesce(F.col(source).cast("string"), F.lit("")))
    sizes = docs.groupBy(F.col(name).alias("source")).agg(F.count("*").alias("documents"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("documents", F.lit(POWER)))
    else:
        given = weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.max("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    blocks = tables.stored(schedule(sizes, block), "schedule")
    planned = blocks.select(F.struct("*").alias(plan))
    if blocks.count() <= MOST_BROADCAST:
        planned = F.broadcast(planned)
    rows = numbered(docs, name, F.col(key), place)
    rows = rows.join(planned, (F.col(name) == F.col(f"{plan}.source")) & (F.floor(F.col(place) / block) == F.col(f"{plan}.number")))
    return rows.select(*columns, F.struct(
        F.col(name).alias("source"), F.col(f"{plan}.number").alias("block"), F.col(f"{plan}.slot").alias("slot"),
        (F.col(f"{plan}.first") + F.col(place) % block).alias("position")).alias("mixed"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture of all sources, weighted by the square root of their sizes.

    Reading by position meets every source at its weight from the first block on: within a source, block counts
    its blocks, and slot says when each is sent.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix(docs).select("doc_id", "mixed.*")


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The same rows and columns, laid out in the order of the mixture: partition after partition, row after row."""
    rows, columns = docs.count(), docs.columns
    own = tables.fresh("own_mixed", docs)
    held = mix(docs.withColumnRenamed("mixed", own), weights)
    files = max(1, -(-rows // ROWS_PER_FILE))
    part = F.floor(F.col("mixed.position") * files / max(1, rows)).cast("int")
    ordered = held.repartitionById(files, part).sortWithinPartitions("mixed.position").drop("mixed")
    return ordered.withColumnRenamed(own, "mixed").select(*columns)
