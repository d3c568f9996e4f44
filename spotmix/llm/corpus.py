"""Helpers shared by the corpus operators: word hashing, staged tables and
positions over distributed data."""

from __future__ import annotations

import sys
import types

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotmix.session import ensure_checkpoint_dir, shared_dir

# Functions of this package run inside Python workers; sending them with their
# code means executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A word is a run of characters other than space and the controls 9 to 13,
# which is exactly how bytes.split() cuts UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def per_process(job: str, name: str, make):
    """The object ``name`` of ``job`` in this process, made on first use.
    Functions sent by value get fresh module globals in every task; this
    outlives the task, so reused worker processes keep what they have learned
    about words. What an earlier job has kept is dropped when another one
    begins: a process never holds the caches of two jobs."""
    kept = sys.modules.setdefault("_spotmix_process", types.ModuleType("_spotmix_process")).__dict__
    if kept.get("job") != job:
        kept["job"], kept["objects"] = job, {}
    objects = kept["objects"]
    if name not in objects:
        objects[name] = make()
    return objects[name]


class WordHashes(dict):
    """Word (bytes) -> 64-bit hash, remembering the first ``keep`` words seen."""

    def __init__(self, keep: int = 300_000):
        super().__init__()
        import xxhash

        self.digest = xxhash.xxh3_64_intdigest
        self.room = keep

    def __missing__(self, word: bytes) -> int:
        value = self.digest(word)
        if self.room:
            self.room -= 1
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x1234567) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter
    non-empty sequence is one shingle, no words give an empty set."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    code = np.full(n, min(len(words), width), np.uint64)
    for i in range(min(len(words), width)):
        code = code * np.uint64(0x100000001B3) + words[i:i + n]
        code ^= code >> np.uint64(29)
    return np.unique(mixed(code))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps do
    not repeat its work, and a lost executor costs only its running tasks."""
    spark = df.sparkSession
    path = shared_dir(spark, f"corpus/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 0..n-1 in ``order`` through a distributed sort; only one
    small row per partition meets in a single task."""
    spark: SparkSession = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = checkpointed(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, "_part").withColumn(name, F.col("_start") + F.col("_row")) \
        .drop("_part", "_row", "_start")


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` joined with their group's row of ``groups`` on ``key``.

    ``size`` is the column with a group's number of rows, ``total`` that of the
    table. Groups that hold a thousandth of the rows or more, of which there
    are at most a thousand, are broadcast, so that their rows don't meet in one
    task; the others are joined by key. Both tables are read twice."""
    heavy = F.col(size) * 1000 >= total
    marked = rows.join(F.broadcast(groups.filter(heavy)), key, "left")
    rest = marked.filter(F.col(size).isNull()).select(*rows.columns).join(groups.filter(~heavy), key)
    return marked.filter(F.col(size).isNotNull()).unionByName(rest)


def block_pairs(rows: DataFrame, blocks: DataFrame, group: list[str], member: str) -> DataFrame:
    """``rows`` dealt to pairs of blocks (``left`` <= ``right``) of their group,
    so that any two members of a group meet in exactly one pair.

    ``blocks`` has the number of ``blocks`` per ``group``; a group within one
    block meets whole, a larger one in bounded parts on many tasks. ``block``
    is the row's own block, from the hash of ``member``.
    """
    return rows.join(blocks, group) \
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")) \
        .drop("blocks", "other")


def linked_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item reachable through pairs (i, j)."""
    label, last = np.arange(n), None
    while last is None or (label != last).any():
        last = label.copy()
        np.minimum.at(label, i, last[j])
        np.minimum.at(label, j, last[i])
        label = label[label]
    return label


def word_hashes() -> WordHashes:
    return per_process("shingles", "word hashes", WordHashes)
