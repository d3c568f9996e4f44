"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian
pruning and exact verification on full shingle sets.

1. Every document gets its set of five-word shingles, a class that equal sets
   share, and a MinHash signature. Exact copies meet only in their class.
2. Classes that agree on a whole band are compared signature batch by batch,
   however many they are. After each batch a pair is dropped once the posterior probability that its
   similarity reaches the threshold falls below ``miss``.
3. Survivors only say which classes belong together in one neighbourhood. The
   full sets of a neighbourhood are compared there, in bounded blocks, and
   pairs that reach the threshold become links.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.llm.components import connected_components
from spotmix.llm.corpus import block_pairs, linked_labels, mixed, shingle_set, staged, word_hashes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = 5        # hashes per band
BANDS = 30      # a pair at 0.85 shares no band with probability 2e-8, at 0.8 with 7e-6
BATCH = 30      # hashes looked at before each pruning decision
BUCKET = 2048   # rows of a bucket in one block; any two blocks of a larger bucket meet
DIRECT = 64     # rows whose pairs are all listed at once
BLOCK_DOCS, BLOCK_SHINGLES = 2_000, 4_000_000  # most that one verification block holds


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ROWS * BANDS 32-bit minima per (non-empty) set."""
    rng = np.random.default_rng(20240117)
    scale = rng.integers(0, 1 << 31, ROWS * BANDS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32)[:, None]
    out = np.full((len(sets), ROWS * BANDS), 0xFFFFFFFF, np.uint32)
    for row, members in zip(out, sets):
        values = (members >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(values), 1024):
            np.minimum(row, (values[at:at + 1024] * scale + shift).min(axis=1), out=row)
    return out


def set_class(members: np.ndarray) -> int:
    """A 64-bit fingerprint that equal sets share."""
    parts = np.array([len(members), mixed(members, 1).sum(), np.bitwise_xor.reduce(mixed(members, 2))], np.uint64)
    return int(mixed(parts, 3)[[0]].view(np.int64)[0] ^ mixed(parts, 4)[[1]].view(np.int64)[0]
               ^ mixed(parts, 5)[[2]].view(np.int64)[0])


def fewest_matches(percent: int, miss: float) -> tuple[int, ...]:
    """Per batch, the fewest agreeing hashes with which a pair stays: with a
    uniform prior, P(similarity >= t | m of n agree) = P(Binomial(n+1, t) <= m)."""
    t, out = percent / 100, []
    for n in range(BATCH, ROWS * BANDS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def surviving_pairs(left: np.ndarray, right: np.ndarray, least: tuple[int, ...],
                    i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (left[i], right[j]) that no batch of hashes rules out."""
    agree = np.zeros(len(i), np.int32)
    for step, fewest in enumerate(least):
        at = slice(step * BATCH, (step + 1) * BATCH)
        agree += (left[i, at] == right[j, at]).sum(axis=1, dtype=np.int32)
        keep = agree >= fewest
        if not keep.all():
            i, j, agree = i[keep], j[keep], agree[keep]
        if not len(i):
            break
    return i, j


def _profiles(batches):
    """(id, text_hash, text) -> (id, text_hash, n_shingles, class, bands, signature)."""
    words = word_hashes()
    for batch in batches:
        texts = batch.column("text")
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(words.of((t or "").encode().lower().split()), 5)
                    for t in texts.slice(start, 1000).to_pylist()]
            full = [s for s in sets if len(s)]
            sig = signatures(full)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for r in range(ROWS):
                bands = mixed(bands ^ sig[:, r::ROWS][:, :BANDS].astype(np.uint64), r)
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            low = (sig & 255).astype(np.uint8)
            rows = iter(range(len(full)))
            spot = [next(rows) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_class(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([None if k is None else bands[k] for k in spot], pa.list_(pa.int64())),
                pa.array([None if k is None else low[k].tobytes() for k in spot], pa.binary()),
            ], ["id", "text_hash", "n_shingles", "class", "bands", "signature"])


def neighbour_labels(sigs: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """For each row the smallest row that surviving pairs lead to. Every row is
    compared with all rows that nothing has linked with it yet."""
    m = len(sigs)
    if m <= DIRECT:
        return linked_labels(m, *surviving_pairs(sigs, sigs, least, *np.triu_indices(m, 1)))
    label, rest = np.arange(m), np.arange(m)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            x = reached.pop()
            found, _ = surviving_pairs(sigs, sigs[x:x + 1], least, rest, np.zeros(len(rest), np.int64))
            if len(found):
                label[found] = first
                reached.extend(found)
                rest = rest[label[rest] != first]
    return label


def _neighbours(least: tuple[int, ...]):
    """(bucket, class, signature) rows sorted by bucket -> links (a, b) that
    join the classes of a bucket whose pairs survive."""
    def joined(ends, classes, sigs):
        a, b, start = [classes[:0]], [classes[:0]], 0
        for end in ends:
            label = start + neighbour_labels(sigs[start:end], least)
            moved = label != np.arange(start, end)
            a.append(classes[start:end][moved])
            b.append(classes[label[moved]])
            start = end
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()),
                                           pa.array(np.concatenate(b), pa.int64())], ["a", "b"])

    def compare(batches):
        # The last bucket of a batch may go on in the next one.
        held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, ROWS * BANDS), np.uint8))
        for batch in batches:
            if not batch.num_rows:
                continue
            sigs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8)
            rows = (batch.column("bucket").to_numpy(), batch.column("class").to_numpy(),
                    sigs.reshape(batch.num_rows, -1))
            buckets, classes, sigs = map(np.concatenate, zip(held, rows))
            ends = np.flatnonzero(np.diff(buckets)) + 1
            yield joined(ends, classes, sigs)
            last = ends[-1] if len(ends) else 0
            held = buckets[last:], classes[last:], sigs[last:]
        yield joined([len(held[0])], *held[1:])
    return compare


def _sets(batches):
    """(class, neighbourhood, text) -> the same with the shingle set and signature."""
    words = word_hashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(words.of(t.encode().lower().split()), 5)
                    for t in part.column("text").to_pylist()]
            low = (signatures(sets) & 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part.column("class"), part.column("neighbourhood"),
                pa.array([s.tobytes() for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in low], pa.binary())],
                ["class", "neighbourhood", "shingles", "signature"])


def _verified(percent: int, least: tuple[int, ...]):
    """All classes of one block pair -> a spanning set of exact links."""
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "class"], ignore_index=True)
        ids, blocks = rows["class"].to_numpy(), rows["block"].to_numpy()
        sigs = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        sizes = rows["shingles"].map(len).to_numpy() // 8
        _, codes = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(codes.max(initial=-1) + 1, bool)
        own = rows["left"].iloc[0] == rows["right"].iloc[0]
        label, links = np.arange(len(rows)), []
        for x in range(1, len(rows)):
            # A cross pair of blocks compares only rows of different blocks.
            others = np.flatnonzero((label[:x] != label[x]) & (own | (blocks[:x] != blocks[x])))
            others, _ = surviving_pairs(sigs, sigs[x:x + 1], least, others, np.zeros(len(others), np.int64))
            if not len(others):
                continue
            mine = codes[starts[x]:starts[x + 1]]
            present[mine] = True
            for y in others:
                if label[y] != label[x]:
                    shared = int(np.count_nonzero(present[codes[starts[y]:starts[y + 1]]]))
                    if 100 * shared >= percent * (int(sizes[x]) + int(sizes[y]) - shared):
                        links.append((ids[x], ids[y]))
                        label[label == label[x]] = label[y]
            present[mine] = False
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return verify


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, text_hash, n_shingles, component_id, kept``.

    Words are lower-cased (A-Z) and shingled by five; a shorter text is one
    shingle. Documents are linked when 100 * intersection >= ``percent`` *
    union. ``component_id`` is the smallest id reachable by links; ``kept``
    marks the one (id, text) that stays for its group. Rows without words or
    text are linked with nothing and stay. Repeated rows get equal answers.
    """
    least = fewest_matches(percent, miss)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    profiles = staged(rows.mapInArrow(_profiles, f"id {id_type}, text_hash long, n_shingles long, "
                                                 "class long, bands array<long>, signature binary"), "profiles")
    found = profiles.filter("class IS NOT NULL")
    classes = staged(found.groupBy("class").agg(
        F.min(F.struct("id", "text_hash")).alias("first"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature"), F.max("n_shingles").alias("n_shingles")), "classes")

    # Buckets of one class need no comparison. In any other all classes meet, in
    # pairs of blocks when there are many.
    banded = classes.select("class", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1") \
        .select("key", F.ceil(F.col("members") / BUCKET).alias("blocks"))
    members = block_pairs(banded, shared, ["key"], "class").join(classes.select("class", "signature"), "class") \
        .select(F.xxhash64("key", "left", "right").alias("bucket"), "class", "signature")
    close = members.repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_neighbours(least), "a long, b long")
    near = connected_components(close).withColumnRenamed("node", "class") \
        .withColumnRenamed("component", "neighbourhood")

    # The texts of those classes, one per class, with their full sets.
    wanted = staged(near.join(classes.select("class", "first", "n_shingles"), "class"), "neighbourhoods")
    texts = rows.join(wanted.hint("shuffle_hash"), rows["id"].eqNullSafe(wanted["first.id"])
                      & (rows["text_hash"] == wanted["first.text_hash"])) \
        .select("class", "neighbourhood", "text")
    sets = texts.mapInArrow(_sets, "class long, neighbourhood long, shingles binary, signature binary")
    blocks = wanted.groupBy("neighbourhood").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    links = block_pairs(sets, blocks, ["neighbourhood"], "class").groupBy("neighbourhood", "left", "right") \
        .applyInPandas(_verified(percent, least), "a long, b long")

    groups = connected_components(links).withColumnRenamed("node", "class")
    grouped = classes.select("class", "first").join(groups, "class", "left") \
        .withColumn("group", F.coalesce("component", "class"))
    keepers = grouped.groupBy("group").agg(F.min("first").alias("keeper"))
    by_class = grouped.join(keepers, "group").select("class", "keeper")
    own = F.struct("id", "text_hash")
    return profiles.select("id", "text_hash", "n_shingles", "class").join(by_class, "class", "left") \
        .withColumn("keeper", F.coalesce("keeper", own)) \
        .select("id", "text_hash", "n_shingles", F.col("keeper.id").alias("component_id"),
                own.eqNullSafe(F.col("keeper")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest id. Rows equal in id and text count as one document."""
    found = staged(near_duplicates(docs, percent, id_col=id_col, text_col=text_col), "near-duplicates")
    dropped = found.filter("NOT kept").select("id", "text_hash").distinct()
    rest = docs.join(dropped, docs[id_col].eqNullSafe(dropped["id"])
                     & (F.xxhash64(docs[text_col]) == dropped["text_hash"]), "left_anti")
    repeated = found.filter("kept").groupBy("id", "text_hash").count().filter("count > 1")
    return rest if repeated.isEmpty() else rest.dropDuplicates([id_col, text_col])
