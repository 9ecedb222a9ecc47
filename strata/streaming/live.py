"""A warehouse kept current from streams: new event files flow into raw, and each table's mart follows.

Every event table has a stream of its own. A micro-batch is appended to raw under a load id made of the stream's own id and the batch's number,
so a batch that is repeated after a stop replaces itself. Then the months of the mart that it touches are rebuilt. A mart stage also
notices dimensions loaded since the last one, so a reloaded user or game reaches earlier rows of the mart too.

All events of a live load carry one load time, that of its first start, as if they had come in one batch. So which file an event comes in
doesn't matter: a closed session stays closed even if its open state arrives later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.operators import ingest
from strata.operators.joins import JoinPolicy
from strata.plans.pipeline import MART_FACT, mart_stage_incremental
from strata.plans.warehouse import Warehouse
from strata.session import use_utc, utc_now
from strata.tables import BY_NAME, TableSpec


def load_time(wh: Warehouse, name: str) -> dt.datetime:
    """The time of the first start of a live load, kept in the warehouse."""
    return wh.started_at(f"live-{name}")


def _start(wh: Warehouse, spec: TableSpec, mart: str, landing: str, checkpoint: str, loaded_at: dt.datetime,
           files_per_batch: int | None, every: str | None, policy: JoinPolicy) -> StreamingQuery:
    def take(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        wh.append_raw(spec, ingest.raw_rows(spec, batch, None, loaded_at), f"live-{spec.name}-{stream}-{number:010d}")
        mart_stage_incremental(wh, utc_now(), policy, marts=(mart,))

    reader = wh.spark.readStream.schema(spec.source)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing).writeStream.queryName(f"live_{spec.name}").option("checkpointLocation", f"{checkpoint}/{spec.name}").foreachBatch(take)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_live_marts(spark: SparkSession, landing: dict[str, str], warehouse: str, checkpoint: str, name: str = "shop",
                     files_per_batch: int | None = None, every: str | None = None, policy: JoinPolicy = JoinPolicy()) -> list[StreamingQuery]:
    """Start a stream for each event table in ``landing`` (table name to the folder where its files appear).

    Events of any age are taken. ``every`` (such as "1 minute") keeps the streams running; without it they take what is there and end.
    Each batch rebuilds the months that it touches, so ``files_per_batch`` should be large where many files wait. After a stop, a start with the same ``checkpoint`` goes on.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse)
    loaded_at, marts = load_time(wh, name), {table: mart for mart, table in MART_FACT.items()}
    return [_start(wh, BY_NAME[table], marts[table], folder, checkpoint, loaded_at, files_per_batch, every, policy) for table, folder in landing.items()]
