"""Exact duplicates by two-pass Bloom filtering, in DataFrame operations alone.

The first pass sets a few bits per text and keeps those that were set twice or
more: a filter that holds every repeated text and few others. The second pass
looks every row up in it. Rows that it doesn't hold are unique and pass
straight through; only the others are shuffled and grouped by their full hash.

The filter has a fixed greatest size. A corpus that outgrows it has more rows
taken for repeated ones, which costs shuffling but never changes a result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmix.llm.corpus import staged, with_group

BLOCK_BITS = 32_768   # bits of one bitmap of the filter; all bits of a text lie in one
BITS_PER_ROW = 16     # at this load about one unique row in seventy is taken for a repeated one
MAX_BLOCKS = 16_384   # 64 MB: the most that the filter, which every executor gets, can hold


def text_hash(text: str) -> Column:
    """SHA-256 of a text with A-Z lower-cased; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def _places(blocks: int) -> dict[str, Column]:
    """The block of a row's ``hash`` and its two bits there."""
    code = F.xxhash64("hash")
    return {"block": F.pmod(code, F.lit(blocks)), "bits": F.array(
        F.pmod(F.shiftright(code, 20), F.lit(BLOCK_BITS)), F.pmod(F.shiftright(code, 40), F.lit(BLOCK_BITS)))}


def repeat_filter(hashes: DataFrame, total: int) -> tuple[DataFrame, int]:
    """``block, bitmap`` of the bits that the ``total`` rows of ``hashes`` set
    twice or more, and the number of blocks. Counts are summed before they are
    shuffled, so a text with very many copies costs no more than any other."""
    blocks = max(1, min(MAX_BLOCKS, -(-total * BITS_PER_ROW // BLOCK_BITS)))
    bits = hashes.withColumns(_places(blocks)).select("block", F.explode("bits").alias("bit"))
    repeated = bits.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return staged(repeated.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")), "repeat-filter"), blocks


def _looked_up(rows: DataFrame, found: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with ``possible``: whether the filter holds their ``hash``."""
    def is_set(i: int) -> str:
        byte = f"conv(hex(substring(bitmap, CAST(bits[{i}] DIV 8 AS INT) + 1, 1)), 16, 10)"
        return f"getbit(CAST({byte} AS INT), CAST(bits[{i}] % 8 AS INT)) = 1"
    # At most MAX_BLOCKS bitmaps of 4 KB.
    return rows.withColumns(_places(blocks)).join(F.broadcast(found), "block", "left") \
        .withColumn("possible", F.expr(f"COALESCE({is_set(0)} AND {is_set(1)}, false)")) \
        .drop("block", "bits", "bitmap")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts exactly one row is kept: the one with the largest
    id (null is the smallest; of rows that share that id, any one). An empty
    table gives no rows.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), text_hash(text_col).alias("hash"))
                  .withColumn("row", F.monotonically_increasing_id()), "text-hashes")
    total = rows.count()
    marked = _looked_up(rows, *repeat_filter(rows, total))
    sha = F.lower(F.hex("hash")).alias("text_sha256")
    unique = marked.filter(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha)
    possible = marked.filter("possible").drop("possible")
    groups = staged(possible.groupBy("hash").agg(F.count(F.lit(1)).alias("size"),
                                                 F.max(F.struct("id", "row")).alias("best")), "text-groups")
    repeated = with_group(possible, groups, "hash", "size", total).select(
        "id", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), sha)
    return unique.unionByName(repeated)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, less all but one of each group of equal
    texts, with the choice of :func:`exact_duplicates`. Rows with a unique text
    are not shuffled."""
    lines = docs.select(F.struct("*").alias("line"), F.col(id_col).alias("id"), text_hash(text_col).alias("hash"))
    hashes = staged(lines.select("hash"), "text-hashes")
    marked = _looked_up(lines, *repeat_filter(hashes, hashes.count()))
    first = marked.filter("possible").groupBy("hash").agg(F.max_by("line", F.struct("id")).alias("line"))
    return marked.filter(~F.col("possible")).select("line.*").unionByName(first.select("line.*"))
