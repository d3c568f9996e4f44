"""Tokenised corpora as ORC files, in ascending document order.

ORC keeps ids run-length encoded in stripes that are read in parallel, with
row indexes and Bloom filters on the document id, so a reader that filters on
``doc_id`` skips files, stripes and row groups by their metadata alone. Where
each file begins in the corpus is stored once, in a small table beside them.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotmix.llm.tokens import encoder, tokenizer_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STARTS = "_starts"  # Spark's readers skip folders whose names begin so
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encoded(definition: str, end_id: int):
    def encode(batches):
        from pyspark import TaskContext

        encode_all, part, at = encoder(definition).encode_all, TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                rows = batch.slice(first, 2000)
                ids, bounds = encode_all(rows.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<i4")
                ends = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(np.full(rows.num_rows, part), pa.int32()),
                    pa.array(at + ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))],
                    ["doc_id", "file", "file_start", "n_ids", "ids"])
                at += int(ends[-1])
    return encode


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``doc_id, file, file_start, n_ids, ids`` to a new folder ``path``.

    Files follow each other in ascending ``doc_id`` (null first, rows of one id
    by a hash of their text), ``file`` is their number and ``file_start`` the
    ids before the document in its file. Every text is encoded whole and ends
    with ``end_id``; a null text is empty. ``tokenizer`` is the path of a
    ``tokenizers`` file.
    """
    spark = docs.sparkSession
    order = ["doc_id", "tie"]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("tie"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc_id", "text") \
        .mapInArrow(_encoded(tokenizer_text(tokenizer, "word_bpe_49k.json"), end_id),
                    f"doc_id {id_type}, file int, file_start long, n_ids int, ids array<int>") \
        .write.options(**ORC_OPTIONS).orc(path)
    sizes = spark.read.orc(path).groupBy("file").agg(F.max(F.col("file_start") + F.col("n_ids")).alias("ids_in_file"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    sizes.select("file", F.coalesce(F.sum("ids_in_file").over(before), F.lit(0)).alias("base")) \
        .write.parquet(f"{path}/{STARTS}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`write_token_files`, plus ``start``: the ids of all
    documents before each one. Filters on ``doc_id`` prune by metadata."""
    starts = spark.read.schema("file int, base long").parquet(f"{path}/{STARTS}")
    return spark.read.orc(path).join(F.broadcast(starts), "file") \
        .withColumn("start", F.col("base") + F.col("file_start")).drop("base")  # one row per file


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        values, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        ends = ends - ends[0]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends), pa.int64()),
            pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_summary(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of rows read back from token files."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "ids").mapInArrow(
        _checksums, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
