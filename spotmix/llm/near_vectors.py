"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction at the
median; vectors within a narrow margin of the split go to both sides. Vectors
are compared only within leaves, in double precision, and links are united.

The margin is narrow because a wide one copies vectors at every split, so that
copies multiply with depth. What one tree misses another finds: trees are added
until a linked pair is missed by all of them with probability MISS.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.llm.components import connected_components
from spotmix.llm.corpus import block_pairs, linked_labels, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISS = 1e-6
MARGIN = 0.25         # of the spread of a barely linked pair along a random direction
PARTED = 0.8          # such a pair is parted by a split this often, times the share of vectors in its margin
SAMPLE_ROWS = 50_000  # distinct vectors on which the splits are fitted; every vector is indexed
LEAF_ROWS = 4_096     # a leaf is split while more vectors of one label than this are expected in it
BLOCK_ROWS = 4_096    # most vectors of one label and leaf that meet in one task


def unit_rows(vectors: list | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length as unit rows in double precision, and which of
    them have a direction at all."""
    x = np.array(vectors, np.float64)
    size = np.abs(x).max(axis=1, initial=0)
    usable = np.isfinite(size) & (size > 0)
    x = x / np.where(usable, size, 1)[:, None]
    return x / np.where(usable, np.sqrt((x * x).sum(axis=1)), 1)[:, None], usable


def grow(sample: np.ndarray, expected: float, margin: float, rng: np.random.Generator, leaves: list,
         together: float = 1.0):
    """A leaf number, or (direction, median, margin, low side, high side).
    ``leaves`` gets, per leaf, how probably a linked pair is still together."""
    def leaf():
        leaves.append(together)
        return len(leaves) - 1

    if expected <= LEAF_ROWS or len(sample) < 32:
        return leaf()
    direction = rng.normal(size=sample.shape[1])
    direction /= np.linalg.norm(direction)
    at = sample @ direction
    middle = float(np.median(at))
    sides = [sample[at <= middle + margin], sample[at >= middle - margin]]
    if max(map(len, sides)) > 0.95 * len(sample):  # copies that no direction parts
        return leaf()
    inside = max(1, len(sides[0]) + len(sides[1]) - len(sample)) / len(sample)
    together *= max(0.01, 1 - PARTED * inside)
    return (direction, middle, margin, *(grow(s, expected * len(s) / len(sample), margin, rng, leaves, together)
                                         for s in sides))


def grow_forest(sample: np.ndarray, expected: float, cosine: float, rng: np.random.Generator) -> list:
    """Trees with their numbers of leaves, as many as MISS asks for."""
    margin = MARGIN * math.sqrt(2 * (1 - cosine) / sample.shape[1])
    trees, missed = [], 1.0
    while missed > MISS:
        leaves: list = []
        trees.append((grow(sample, expected, margin, rng, leaves), len(leaves)))
        missed *= 1 - min(leaves)
    return trees


def route(node, x: np.ndarray, rows: np.ndarray, out: list) -> None:
    """Append (leaf, rows) for every leaf that ``rows`` of ``x`` fall in."""
    if not len(rows):
        return
    if isinstance(node, int):
        out.append((node, rows))
        return
    direction, middle, margin, low, high = node
    at = x[rows] @ direction
    route(low, x, rows[at <= middle + margin], out)
    route(high, x, rows[at >= middle - margin], out)


def _leaves(forests: dict):
    """(class, group, copies, vector) -> one row per leaf the vector falls in."""
    def assign(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                vectors = part.column("vector").to_pylist()
                lengths = np.array([len(v) for v in vectors])
                found: list[tuple[int, int]] = []
                for size in np.unique(lengths):
                    rows = np.flatnonzero(lengths == size)
                    x, _ = unit_rows([vectors[r] for r in rows])
                    at = 0
                    for tree, leaves in forests.get(int(size), [(0, 1)]):
                        out: list = []
                        route(tree, x, np.arange(len(rows)), out)
                        found += [(int(rows[r]), at + leaf) for leaf, inside in out for r in inside]
                        at += leaves
                if not found:
                    continue
                row, leaf = np.array(sorted(found)).T
                ends = np.searchsorted(row, np.arange(len(vectors) + 1))
                own = [leaf[ends[r]:ends[r + 1]].astype(np.int32).tobytes() for r in range(len(vectors))]
                raw = [np.array(v, np.float64).tobytes() for v in vectors]
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays([
                    part.column("class").take(take), part.column("label").take(take),
                    part.column("copies").take(take), pa.array(lengths[row], pa.int32()),
                    pa.array(leaf, pa.int32()), pa.array(own, pa.binary()).take(take),
                    pa.array(raw, pa.binary()).take(take)],
                    ["class", "label", "copies", "length", "leaf", "leaves", "vector"])
    return assign


def _compare(cosine: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Per class its links found first in this leaf, and a linked class."""
        rows = rows.sort_values("class", ignore_index=True)
        ids, copies = rows["class"].to_numpy(), rows["copies"].to_numpy()
        x, _ = unit_rows([np.frombuffer(v, np.float64) for v in rows["vector"]])
        # Two vectors can share several leaves: the first one counts the link.
        leaf, own = rows["leaf"].iloc[0], [np.frombuffer(v, np.int32) for v in rows["leaves"]]
        earlier = [v[v < leaf] for v in own]
        codes = np.unique(np.concatenate(earlier))
        member = np.zeros((len(rows), len(codes)), np.float32)
        for r, v in enumerate(earlier):
            member[r, np.searchsorted(codes, v)] = 1
        block, apart = rows["block"].to_numpy(), rows["left"].iloc[0] != rows["right"].iloc[0]
        count, a, b = np.zeros(len(rows), np.int64), [], []
        for start in range(0, len(rows), 512):
            part = slice(start, start + 512)
            near = x[part] @ x.T >= cosine
            near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
            if apart:
                near &= block[part, None] != block[None]
            i, j = np.nonzero(near)
            a.append(i + start)
            b.append(j)
            if len(i):
                first = near & (member[part] @ member.T == 0)
                count[part] += first @ copies
        label = linked_labels(len(rows), np.concatenate(a), np.concatenate(b))
        some = (count > 0) | (label != np.arange(len(rows)))
        return pd.DataFrame({"a": ids[some], "b": ids[label[some]], "links": count[some]})
    return links


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", seed: int = 7) -> DataFrame:
    """One row per row of ``vectors``: ``id, n_links, component_id``.

    Vectors of equal, non-null label and equal length are linked when their
    cosine is at least ``cosine``. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable. A null or zero
    vector, one with null or non-finite components, or one without a label is
    linked with nothing. Equal vectors are compared once, whatever their
    number. A linked pair meets in no leaf of any tree with probability MISS.
    """
    usable = F.expr(f"`{label_col}` IS NOT NULL AND size(`{vector_col}`) > 0 AND exists(`{vector_col}`, x -> x <> 0) "
                    f"AND forall(`{vector_col}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))")
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
        F.when(usable, F.xxhash64(label_col, vector_col)).alias("class"))
    classes = staged(rows.filter("class IS NOT NULL").groupBy("class").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"),
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "vector-classes")

    # The class is a hash, so the smallest ones are a random sample.
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = classes.orderBy("class").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector").combine_chunks()
    lengths = pc.list_value_length(sample).to_numpy(zero_copy_only=False)
    forests, rng = {}, np.random.default_rng(seed)
    for size in np.unique(lengths).tolist():
        same = sample.filter(pa.array(lengths == size))
        x, _ = unit_rows(same.flatten().to_numpy(zero_copy_only=False).reshape(len(same), size))
        forests[size] = grow_forest(x, largest * len(x) / len(sample), cosine, rng)
    schema = f"class long, label {classes.schema['label'].dataType.simpleString()}, copies long, " \
             "length int, leaf int, leaves binary, vector binary"
    leaves = staged(classes.select("class", "label", "copies", "vector")
                    .mapInArrow(_leaves(forests), schema), "vector-leaves")
    group = ["label", "length", "leaf"]
    blocks = leaves.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    found = staged(block_pairs(leaves, blocks, group, "class").groupBy(*group, "left", "right")
                   .applyInPandas(_compare(cosine), "a long, b long, links long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    grouped = classes.select("class", "first", "copies").join(counts, "class", "left") \
        .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("group", F.coalesce("component", "class"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    known = grouped.join(firsts, "group").select(
        "class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = rows.filter("class IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.filter("class IS NOT NULL").select("id", "class").join(known, "class") \
        .select("id", "n_links", "component_id").unionByName(alone)
