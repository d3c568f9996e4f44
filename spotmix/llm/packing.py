"""Pack tokenised documents into training sequences of equal length.

Shortest-pack-first over the histogram of piece lengths: lengths are placed
longest first, each into the emptiest packs that can take it, and only counts
of packing patterns are kept. Patterns are then joined back to the pieces by
their rank among pieces of equal length.
"""

from __future__ import annotations

import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmix.llm.corpus import staged
from spotmix.llm.tokens import encoder, tokenizer_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, piece lengths) patterns that use every piece exactly once.

    At most two patterns are added per length, so there are never more than
    about ``2 * size`` of them, whatever the number of pieces.
    """
    open_packs: dict[int, list[list]] = defaultdict(list)  # space left -> [count, lengths]
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, packs in open_packs.items() if packs and s >= length), default=None)
            if space is None:
                fit = 1 if size // length == 1 or left < size // length else size // length
                open_packs[size - fit * length].append([left // fit, (length,) * fit])
                left -= left // fit * fit
                continue
            pack = open_packs[space][-1]
            used = min(left, pack[0])
            open_packs[space - length].append([used, (*pack[1], length)])
            pack[0] -= used
            left -= used
            if not pack[0]:
                open_packs[space].pop()
    return [(count, lengths) for packs in open_packs.values() for count, lengths in packs]


def _pieces(definition: str, end_id: int, size: int, with_ids: bool):
    """(doc_id, text) -> pieces of at most ``size`` ids, each with its rank
    among this task's pieces of its length."""
    def cut(batches):
        from pyspark import TaskContext

        encode_all, part = encoder(definition).encode_all, TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                rows = batch.slice(first, 2000)
                ids, bounds = encode_all(rows.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                totals = np.diff(bounds) + 1
                count = -(-totals // size)
                doc = np.repeat(np.arange(len(totals)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * size
                length = np.minimum(size, totals[doc] - start)
                order = np.argsort(length, kind="stable")
                firsts = np.searchsorted(length[order], length[order])
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - firsts + seen[length[order]]
                seen += np.bincount(length, minlength=size + 1)
                at = np.cumsum(length) - length
                columns = [rows.column("doc_id").take(pa.array(doc)), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()),
                           pa.array([zlib.crc32(ids[a:a + n]) for a, n in zip(at, length)], pa.int64()),
                           pa.array(totals[doc], pa.int64()), pa.array(np.full(len(doc), part), pa.int32()),
                           pa.array(rank, pa.int64())]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([*at, len(ids)], pa.int32()),
                                                            pa.array(ids.astype("<i4"), pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return cut


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, first sequence and offset of each slot."""
    slots, taken, sequence = defaultdict(list), defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in slots.items()}


def pack_documents(docs: DataFrame, size: int = 1024, end_id: int = 0, tokenizer: str | None = None,
                   with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, if asked for, its token ``ids``.

    Each text is encoded whole (null is empty), ended by ``end_id`` and cut
    every ``size`` ids; pieces fill sequences of at most ``size`` ids from
    offset 0 without gaps. Repeated rows are packed each for itself. The
    histogram has ``size`` entries, and so has all that the driver sees.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, part int, rank long" \
             + ", ids array<int>" * with_ids
    pieces = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces(tokenizer_text(tokenizer, "byte_bpe_50k.json"), end_id, size, with_ids), schema), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("pieces")).collect()}
    slots = _slots(packing_patterns(histogram, size))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("rank"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for one in np.unique(length):
                rows = np.flatnonzero(length == one)
                firsts, sequences, offsets = slots[int(one)]
                slot = np.searchsorted(firsts, rank[rows], "right") - 1
                sequence[rows] = sequences[slot] + rank[rows] - firsts[slot]
                offset[rows] = offsets[slot]
            names = columns + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema.replace(", part int, rank long", "") + ", sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids`` from pieces packed ``with_ids``: at most
    one sequence's ids meet at a time."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))
