"""Hard negatives for contrastive training, scored by packed integer products.

Vectors become integers. Several candidates' components are shifted to be
positive and laid side by side in separated fields of one wide integer, so a
single multiplication per component of an anchor advances all their inner
products at once; the fields are then taken apart into exact scores.

Candidates and anchors lie in blocks, one table row each. Every block of
anchors meets every block of candidates in a group of two rows, so no task holds
more than that, and only the best few candidates per anchor leave a task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmix.llm.corpus import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE_BITS = 11          # a candidate's place in its block
BLOCK_ROWS = 1 << PLACE_BITS
STRIP_ROWS = 256         # anchors scored at a time
EXACT_BITS = 50          # integers this wide are exact in double precision, with room to add
PACKED = "ids binary, labels binary, width int, vectors binary, positives binary"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of two integer matrices, one row per anchor.

    The wide integers are doubles while a field fits in EXACT_BITS, which lets
    the matrix product of numpy do the work, and Python's unbounded integers
    otherwise."""
    low = min(0, int(rows.min(initial=0)))
    reach = max(1, int(np.abs(anchors).sum(axis=1).max(initial=0)) * (max(0, int(rows.max(initial=0))) - low))
    width = (2 * reach).bit_length()
    kind = np.float64 if width <= EXACT_BITS else object
    fields = max(1, EXACT_BITS // width)
    padded = np.zeros((-(-len(rows) // fields) * fields, rows.shape[1]), kind)
    padded[:len(rows)] = rows.astype(kind) - low
    wide = sum(padded[k::fields] * (1 << width * k) for k in range(fields))
    total = anchors.astype(kind) @ wide.T
    total = (total.astype(np.int64) if kind is np.float64 else total) + sum(reach << width * k for k in range(fields))
    out = np.empty((len(anchors), len(padded)), total.dtype)
    for k in range(fields):
        out[:, k::fields] = (total >> width * k) % (1 << width) - reach
    return out[:, :len(rows)] + low * anchors.sum(axis=1)[:, None].astype(total.dtype)


def _pack(scale: int):
    """(id, label, vector, positives) rows -> one row per block of vectors of
    one length, in order of id."""
    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                vectors, scores = part.column("vector"), part.column("positives").to_pylist()
                lengths = vectors.value_lengths().to_numpy()
                starts = vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py()
                values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype("<i8")
                for width in np.unique(lengths):
                    rows = np.flatnonzero(lengths == width)
                    rows = rows[np.argsort(ids[rows], kind="stable")]
                    x = values[starts[rows][:, None] + np.arange(width)]
                    if np.abs(x).max(initial=0) < 1 << 31:
                        x = x.astype("<i4")
                    best = np.array([scores[r] for r in rows], "<i8") if scores[0] else np.zeros(0, "<i8")
                    yield pa.RecordBatch.from_pylist([{
                        "ids": ids[rows].tobytes(), "labels": labels[rows].tobytes(), "width": int(width),
                        "vectors": x.tobytes(), "positives": best.tobytes()}], schema=pa.schema([
                            ("ids", pa.binary()), ("labels", pa.binary()), ("width", pa.int32()),
                            ("vectors", pa.binary()), ("positives", pa.binary())]))
    return pack


def _unpacked(row) -> tuple[np.ndarray, ...]:
    ids, labels = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.labels, "<i8")
    kind = "<i4" if len(row.vectors) == 4 * len(ids) * row.width else "<i8"
    return ids, labels, np.frombuffer(row.vectors, kind).reshape(len(ids), row.width).astype(np.int64), \
        np.frombuffer(row.positives, "<i8").reshape(len(ids), -1)


def _strips(pair: pd.DataFrame):
    """The anchors of a pair of blocks, some at a time, with every candidate's
    score and place in one sortable number, and whether the labels agree."""
    anchors, rows = (_unpacked(next(pair[pair["is_anchor"] == side].itertuples())) for side in (True, False))
    place = BLOCK_ROWS - 1 - np.arange(len(rows[0]))  # of equal scores, the smaller id counts as higher
    for start in range(0, len(anchors[0]), STRIP_ROWS):
        ids, labels, x, scores = (part[start:start + STRIP_ROWS] for part in anchors)
        yield ids, scores, packed_scores(x, rows[2]) * BLOCK_ROWS + place, labels[:, None] == rows[1], rows[0]


def _best(count: int):
    def best(pair: pd.DataFrame) -> pd.DataFrame:
        """Each anchor's ``count`` highest other rows of its label in the block."""
        found = []
        for ids, _, keys, same, others in _strips(pair):
            for i, anchor in enumerate(ids):
                top = np.sort(keys[i, same[i] & (others != anchor)])[::-1][:count]
                found += [(anchor, others[BLOCK_ROWS - 1 - (k & BLOCK_ROWS - 1)], k >> PLACE_BITS) for k in top.tolist()]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])
    return best


def _hard(count: int, low: int, high: int):
    def hard(pair: pd.DataFrame) -> pd.DataFrame:
        """For each anchor and positive score, the ``count`` highest rows of
        other labels in the block whose scores lie in its range."""
        found = []
        for ids, scores, keys, same, others in _strips(pair):
            for i, anchor in enumerate(ids):
                order = np.sort(keys[i, ~same[i]])
                for score in {int(s) for s in scores[i, 1:1 + scores[i, 0]]}:
                    # low% <= score <= high%, in whole numbers
                    ends = np.searchsorted(order, np.array([-(-low * score // 100), high * score // 100 + 1], order.dtype)
                                           * BLOCK_ROWS)
                    top = order[max(ends[0], ends[1] - count):ends[1]].tolist()
                    found += [(anchor, score, others[BLOCK_ROWS - 1 - (k & BLOCK_ROWS - 1)], k >> PLACE_BITS) for k in top]
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "negative_id", "negative_score"])
    return hard


def _paired(anchors: DataFrame, blocks: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on every pair of a block of anchors and one of candidates of
    the same length. Each pair is a group of its own, whatever the data."""
    pairs = staged(anchors.select("width", F.col("number").alias("anchor"))
                   .join(blocks.select("width", F.col("number").alias("block")), "width").drop("width"), "block-pairs")
    parts = max(1, min(pairs.count(), 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    sides = [df.withColumnRenamed("number", name).join(pairs, name).withColumn("is_anchor", F.lit(name == "anchor"))
             for name, df in (("anchor", anchors), ("block", blocks))]
    return sides[0].unionByName(sides[1]).repartition(parts, "anchor", "block") \
        .groupBy("anchor", "block").applyInPandas(work, schema)


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as the integer floor(scale * x), and a row's score is
    its inner product with the anchor; of equal scores the smaller id comes
    first. An anchor's positives are its first ``positives`` other rows of the
    same label. For each of them, the first ``negatives`` rows of other labels
    are returned that score between ``low`` and ``high`` percent of it.

    Rows without a label or vector, or with a null or non-finite component, take
    no part. Vectors of different lengths are not compared. Anchors without
    positives, and positives without a negative in range, give no rows.
    """
    usable = F.expr(f"`{id_col}` IS NOT NULL AND `{label_col}` IS NOT NULL AND `{vector_col}` IS NOT NULL AND forall("
                    f"`{vector_col}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    rows = vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))

    def packed(df: DataFrame, name: str) -> DataFrame:
        return staged(df.select("id", "label", "vector", "positives").mapInArrow(_pack(scale), PACKED)
                      .withColumn("number", F.monotonically_increasing_id()), name)

    rows = rows.withColumn("positives", F.array().cast("array<long>"))
    blocks = packed(rows, "vector-blocks")
    anchors = staged(rows.filter("anchor").drop("anchor"), "anchors")
    parts = max(1, -(-anchors.count() // BLOCK_ROWS))

    def first(df: DataFrame, count: int, group: list[str], score: str, other: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    found = _paired(packed(anchors.repartition(parts), "anchor-blocks"), blocks, _best(positives),
                    "anchor_id long, positive_id long, positive_score long")
    near = staged(first(found, positives, ["anchor_id"], "positive_score", "positive_id").drop("rank"), "positives")
    # Each anchor carries the number of its positives and their scores, filled up to one length.
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("s")).select(
        "id", F.slice(F.concat(F.array(F.size("s").cast("long")), "s", F.array_repeat(F.lit(0).cast("long"), positives)),
                      1, positives + 1).alias("positives"))
    found = _paired(packed(anchors.drop("positives").join(scores, "id").repartition(parts), "scored-anchors"), blocks, _hard(negatives, low, high),
                    "anchor_id long, positive_score long, negative_id long, negative_score long")
    hard = first(found, negatives, ["anchor_id", "positive_score"], "negative_score", "negative_id")
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
