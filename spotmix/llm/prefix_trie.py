"""The prefix trie of conversations, cut again and again at half its depth.

A trie of greatest depth 2^k is cut at half its depth: every sequence's prefix
up to the cut gets a name, which makes an upper trie and a forest of lower ones
below the names. All of them are cut again in the same step, so a trie of any
depth is built in about log2(depth) steps, each a plain aggregation over turns.
The totals of subtrees are then grafted back the same way: from the lower tries
to all nodes above the cut, the smallest tries first.

No sequence is ever gathered: a conversation of any length stays a set of rows.
"""

from __future__ import annotations

import hashlib
import sys
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.llm.corpus import WORD_PATTERN, staged, with_group, with_position

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_IDS = 1_000  # ids written into one row of text before texts are joined up
ENDS = "conv long, depth int, first long, ids string"


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """``conv, pos, role, text``: the turns of each conversation numbered from
    1 by turn (null first; then by role and text). Null roles and texts become
    empty; rows without a conversation are left out. A long conversation is
    numbered by many tasks."""
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    placed = with_position(rows, [F.col(c) for c in ("conv", "turn", "role", "text")], "at")
    starts = placed.groupBy("conv").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("turns"))
    return staged(with_group(placed, staged(starts, "conversation-starts"), "conv", "turns", placed.count()).select(
        "conv", (F.col("at") - F.col("start") + 1).cast("int").alias("pos"), "role", "text"), "turns")


def _print(*cols: str) -> list:
    """128 bits of an order-free fingerprint of rows that carry their place."""
    return [F.bit_xor(F.xxhash64(*cols)).alias("x"), F.bit_xor(F.xxhash64(*reversed(cols))).alias("y")]


def named_prefixes(turns: DataFrame, sequences: DataFrame, depth: int) -> DataFrame:
    """``seq, depth, name, words`` of every prefix of every sequence.

    From the largest tries to the smallest, each step names the prefixes at the
    cuts: by the name of the trie's root and the turns from there to the cut.
    ``words`` is the size of the prefix's last turn."""
    names = sequences.select("seq", F.lit(0).alias("depth"), F.lit("").alias("name"), F.lit(0).cast("long").alias("words"))
    for level in reversed(range(depth.bit_length())):
        half = 1 << level
        block = F.expr(f"CAST((pos - 1) DIV {half} AS INT)")
        upper = turns.filter(block % 2 == 0).groupBy("seq", (block * half).alias("depth")).agg(
            F.count(F.lit(1)).alias("turns"), *_print("pos", "a", "b"),
            F.max(F.when(F.col("pos") % half == 0, F.col("words"))).alias("last")).filter(F.col("turns") == half)
        cut = upper.join(names, ["seq", "depth"]).select(
            "seq", (F.col("depth") + half).alias("depth"), F.md5(F.concat_ws(" ", "name", "x", "y")).alias("name"),
            F.col("last").alias("words"))
        names = names.unionByName(staged(cut, "cut-prefixes"))
    return names


def grafted_totals(nodes: DataFrame, paths: DataFrame, depth: int, values: list[str]) -> DataFrame:
    """``conv, depth`` and the sums of ``values`` over each node's subtree.

    From the smallest tries to the largest, the totals below each cut are added
    to every node of the upper trie on the way to it. ``paths`` holds the node
    of each prefix of each sequence; a node's own ``conv`` is one of them."""
    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("conv", "depth").agg(*[F.sum(v).alias(v) for v in values])

    parts = [nodes.select("conv", "depth", *values)]
    for level in range(depth.bit_length()):
        half = 1 << level
        cuts = summed(reduce(DataFrame.unionByName, parts).filter(F.col("depth") % (2 * half) == half))
        above = paths.withColumn("block", F.expr(f"depth DIV {half}"))
        way = cuts.select(F.col("conv").alias("seq"), F.expr(f"depth DIV {half} - 1").alias("block"), *values)
        parts.append(staged(summed(above.join(way, ["seq", "block"])), "grafted-totals"))
    return summed(reduce(DataFrame.unionByName, parts))


def _chunks(batches):
    """Ids in order of their node -> texts of up to CHUNK_IDS of them."""
    for batch in batches:
        rows, out = list(zip(*(batch.column(c).to_pylist() for c in ("conv", "depth", "member")))), []
        start = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end][:2] != rows[start][:2] or end - start == CHUNK_IDS:
                out.append((*rows[start], ",".join(str(r[2]) for r in rows[start:end])))
                start = end
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int32(), pa.int64(), pa.string()))], ["conv", "depth", "first", "ids"])


def _digests(batches):
    """Texts in order of their node and first id -> one SHA-256 per node. Only
    the running digest is held, whatever the number of ids."""
    node, digest = None, None

    def done():
        return pa.RecordBatch.from_pylist([{"conv": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}],
                                          schema=pa.schema([("conv", pa.int64()), ("depth", pa.int32()),
                                                            ("ends_sha256", pa.string())]))
    for batch in batches:
        for row in batch.to_pylist():
            if (row["conv"], row["depth"]) == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = (row["conv"], row["depth"]), hashlib.sha256()
            digest.update(row["ids"].encode())
    if node:
        yield done()


def _ends_digest(ends: DataFrame) -> DataFrame:
    """``conv, depth, ends_sha256`` of the ids (``member``) that end at each node."""
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv", "depth", "member"]
    chunks = ends.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_chunks, ENDS)
    return chunks.repartition(parts, "conv", "depth").sortWithinPartitions("conv", "depth", "first") \
        .mapInArrow(_digests, "conv long, depth int, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has one row per turn; ``columns`` name its columns as in
    :func:`numbered_turns`. ``conversations`` may list (in its first column)
    conversations that count even without a turn.

    A node is a sequence of ``depth`` turns, equal in role and text; the
    conversations that begin with it are its members. ``conv_id`` is the
    smallest member and, with ``depth``, identifies the node; ``parent_conv_id``
    is the parent's (null for the root). ``n_convs`` counts members,
    ``n_children`` children and ``n_leaves`` the childless nodes of the subtree.
    ``saved_tokens`` is what storing shared turns once saves: the sum over the
    subtree of each node's members but one times the words of its last turn.
    ``ends_sha256`` is the SHA-256 of the ascending, comma-joined ids of the
    members that end at the node. Without any conversation there are no rows.
    """
    rows = numbered_turns(turns, **columns)
    coded = staged(rows.select(
        "conv", "pos", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
        F.size(F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})"))).cast("long").alias("words")), "coded-turns")
    whole = coded.groupBy("conv").agg(F.count(F.lit(1)).cast("int").alias("turns"), *_print("pos", "a", "b"))
    if conversations is not None:
        empty = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv")).filter("conv IS NOT NULL") \
            .distinct().join(whole.select("conv"), "conv", "left_anti")
        whole = whole.unionByName(empty.select("conv", F.lit(0).alias("turns"), *[
            F.lit(0).cast("long").alias(c) for c in ("x", "y")]))
    whole = staged(whole, "conversation-prints")
    # Equal conversations are one sequence, known by the smallest of them.
    alike = ["turns", "x", "y"]
    sequences = staged(whole.groupBy(*alike).agg(F.min("conv").alias("seq"), F.count(F.lit(1)).alias("copies")), "sequences")
    depth = sequences.agg(F.max("turns")).first()[0] or 0
    own = coded.withColumnRenamed("conv", "seq").join(sequences.select("seq"), "seq", "left_semi")
    named = staged(named_prefixes(staged(own, "sequence-turns"), sequences, depth)
                   .join(sequences.select("seq", "copies", "turns"), "seq"), "named-prefixes")

    nodes = staged(named.groupBy("depth", "name").agg(
        F.min("seq").alias("conv"), F.sum("copies").alias("n_convs"), F.max("words").alias("words"),
        F.count(F.lit(1)).alias("sequences")).withColumn("node", F.concat_ws(" ", "depth", "name")), "nodes")
    paths = staged(with_group(named.select("seq", "depth", "turns", F.concat_ws(" ", "depth", "name").alias("node")),
                              nodes.select("node", "conv", "sequences"), "node", "sequences", named.count())
                   .select("seq", "depth", "turns", "conv"), "paths")
    parents = nodes.join(paths.select(F.col("seq").alias("conv"), (F.col("depth") + 1).alias("depth"),
                                      F.col("conv").alias("parent_conv_id")), ["conv", "depth"], "left")
    children = parents.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv"), (F.col("depth") - 1).alias("depth")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    known = staged(parents.join(children, ["conv", "depth"], "left").select(
        "conv", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")
    totals = grafted_totals(known, paths, depth, ["n_leaves", "saved_tokens"])

    last = paths.filter("depth = turns").select("seq", F.col("conv").alias("node"))
    ends = with_group(whole.select(F.col("conv").alias("member"), F.concat_ws(" ", *alike).alias("code")),
                      sequences.join(last, "seq").select(F.concat_ws(" ", *alike).alias("code"), "copies",
                                                         F.col("node").alias("conv"), F.col("turns").alias("depth")),
                      "code", "copies", whole.count())
    return known.drop("n_leaves", "saved_tokens").join(totals, ["conv", "depth"]) \
        .join(_ends_digest(ends), ["conv", "depth"], "left").select(
            F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
