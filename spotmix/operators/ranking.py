"""Ranking within groups that may be too large for one task.

A window ``row_number`` puts a whole group into one task. When a group can be
unbounded (all brands of a month), :func:`row_number_by_sort` ranks through a
distributed global sort instead: range-partition by (group, order), number
rows within each sorted partition, add per-partition offsets (one small row per
partition) and subtract each group's first position (one small row per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotmix.session import ensure_checkpoint_dir


def row_number_by_sort(df: DataFrame, group: str, order: list[Column], name: str = "rank",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n within ``group`` in ``order`` (which must make the
    order total, for instance by ending with a unique key)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, F.col(group), *order)
               .sortWithinPartitions(F.col(group), *order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # Positions are read twice below; checkpointing (to the shared checkpoint
    # folder) pins them to one sort, and survives the loss of an executor.
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    ensure_checkpoint_dir(spark)
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    placed = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        "_pos", F.col("_offset") + F.col("_local"))
    firsts = placed.groupBy(group).agg(F.min("_pos").alias("_first"))
    ranked = placed.join(firsts, group).withColumn(
        name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
    return ranked.drop("_pid", "_mid", "_local", "_offset", "_pos", "_first")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group. Spark plans the ``rank <= k``
    filter as a group limit applied before the shuffle, so each task sends at
    most k rows per group however large a group grows."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k) \
        .withColumn(name, F.col(name).cast("int"))
