"""Structured Streaming jobs over the airing log.

The airing log is read as a file stream (``readStream``) in load order. The
stateful jobs merge each micro-batch into persistent tables in
``foreachBatch``; the stream's checkpoint records which files are done, and
the tables record the last applied micro-batch, so a restarted query neither
loses nor double-counts records. No record is dropped for lateness: late and
restated records simply update the day they belong to.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmix.operators.airings import daily_sums_of_log
from spotmix.plans.features import DENSE_COLUMNS
from spotmix.plans.reports import late_airing_counts
from spotmix.sources.store import AIRING_BUCKET, BRAND_BUCKET, BucketTable, SnapshotTable
from spotmix.sources.tables import AIRINGS_SCHEMA
from spotmix.streaming.incremental import (
    CURRENT_COLUMNS,
    IncrementalFeatures,
    stage_batch,
)


def files_per_load(spark: SparkSession, landing: str) -> int:
    """The most files that one load, a folder under ``landing``, was written in."""
    files = spark.read.schema(AIRINGS_SCHEMA).option("recursiveFileLookup", "true").parquet(landing).inputFiles()
    return max(Counter(file.rsplit("/", 1)[0] for file in files).values(), default=1)


def read_airing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The airing files under ``landing`` (sub-folders included) as a stream,
    oldest file first, ``files_per_batch`` files per micro-batch.

    By default that is as many as the largest load has. Every micro-batch
    rewrites the parts of the tables that it touches, so their number must
    follow the loads and not the files, which grow with the log."""
    return (spark.readStream.schema(AIRINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch or files_per_load(spark, landing))
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class _Once:
    """Skip micro-batches already applied to a table (by batch id)."""

    def __init__(self, table: SnapshotTable):
        self.table = table

    def done(self, batch_id: int) -> bool:
        return self.table.exists() and self.table.meta().get("epoch", -1) >= batch_id


def current_airings_stream(spark: SparkSession, stream: DataFrame, root: str,
                           checkpoint: str) -> DataFrame:
    """Keep the current-airings table up to date from the stream."""
    table = BucketTable(spark, f"{root}/current", AIRING_BUCKET)
    once = _Once(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if once.done(batch_id):
            return
        table.publish(stage_batch(table, batch)[0], {"epoch": batch_id})

    _run(stream, handle, checkpoint)
    return table.read().select(*CURRENT_COLUMNS)


def daily_category_totals_stream(spark: SparkSession, stream: DataFrame, root: str,
                                 checkpoint: str) -> DataFrame:
    """Keep per brand-day category sums current: each micro-batch recomputes
    only the brand-days it touches, from the merged current airings."""
    current_t = BucketTable(spark, f"{root}/current", AIRING_BUCKET)
    daily_t = BucketTable(spark, f"{root}/daily", BRAND_BUCKET)
    once = _Once(current_t)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if once.done(batch_id):
            return
        staged, keys = stage_batch(current_t, batch)
        current = current_t.read(staged=staged)
        keys = keys.filter(F.col("airing_date").isNotNull()).withColumnRenamed("airing_date", "date")
        touched = current.join(keys.withColumnRenamed("date", "airing_date"),
                               ["brand_id", "airing_date"], "left_semi")
        fresh = daily_sums_of_log(touched, "cost", current=True)
        daily_t.replace(keys, fresh, {"epoch": batch_id})
        current_t.publish(staged, {"epoch": batch_id})

    _run(stream, handle, checkpoint)
    return daily_t.read()


def late_airing_monitor_stream(spark: SparkSession, stream: DataFrame, root: str,
                               checkpoint: str) -> DataFrame:
    """Count records, late records and the largest delay per brand and load
    day. The counts are a streaming aggregation whose state lives in the
    checkpoint; updated keys are upserted into the output table."""
    table = BucketTable(spark, f"{root}/late", BRAND_BUCKET)
    once = _Once(table)
    counts = late_airing_counts(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if once.done(batch_id):
            return
        table.replace(batch.select("brand_id", "load_day"), batch, {"epoch": batch_id})

    query = (counts.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


def features_stream(spark: SparkSession, stream: DataFrame, kpi: DataFrame, media: DataFrame,
                    root: str, checkpoint: str) -> DataFrame:
    """Keep the dense feature table current from the stream (static KPI and
    media inputs), recomputing only brands a micro-batch touches."""
    job = IncrementalFeatures(spark, root, kpi, media)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= job.last_batch():
            return
        job.apply(batch, batch_id)

    _run(stream, handle, checkpoint)
    return job.table().select(*DENSE_COLUMNS)
