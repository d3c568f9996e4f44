"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spotmix.llm.corpus import WORD_PATTERN, staged, with_position

BUCKETS = 4096  # hash ranges per source; only one of them is looked at row by row


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def _roll(docs: DataFrame, columns: list[str], seed: int) -> Column:
    """A seeded place of each row in its source's random order, 0..2^40-1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[docs[c] for c in columns]), 24)


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: ``source, source_size, target, whole, last_roll``.

    Sizes are word counts. ``weights`` go to the sources in code-point order,
    null last, repeating. The mix is ``share`` times all words; a source stops
    at ``max_epochs`` times its size and its excess goes to the others by
    weight. Each row is taken ``whole`` times, and once more when its roll is
    at most ``last_roll``, which is set so that the source's words meet its
    target to within half of one row (equal rows are taken together).
    """
    sized = staged(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                               _roll(docs, [id_col, text_col], seed).alias("roll")), "mixing-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    sources = staged(ranked.select("source", "source_size", weight.alias("weight"),
                                   (F.col("source_size") * max_epochs).alias("cap")), "mixing-sources")

    # Raise the level (words per unit of weight) until no further source is full.
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = F.col("cap") <= F.lit(level) * F.col("weight")
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("cap")).otherwise(0.0)),
                          F.sum(F.when(is_full, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == full or not row[2]:
            level = level if row[2] else float("inf")
            break
        full, level = row[0], max(level, (budget - row[1]) / row[2])
    target = F.when(F.col("cap") <= F.lit(level) * F.col("weight"), F.col("cap")) \
        .otherwise(F.lit(level if level < float("inf") else 0.0) * F.col("weight"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = sources.withColumn("target", target).withColumn("whole", whole.cast("int")) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # The range of rolls in which the remaining words run out, then the row in it.
    bucket = F.shiftright("roll", 28)
    sums = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("upto", F.sum("words").over(running))
    joined = sums.alias("s").join(wanted.alias("w"), F.expr("s.source <=> w.source"))
    edge = joined.filter("upto > rest AND upto - words <= rest").groupBy(F.col("w.source").alias("source")) \
        .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("taken"), "rest")).alias("edge"))
    inside = sized.alias("d").join(edge.alias("e"), F.expr(
        "d.source <=> e.source AND shiftright(d.roll, 28) = e.edge.bucket")).select("d.*", "e.edge")
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("roll")
                              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inside = inside.withColumn("here", upto + F.col("edge.taken"))
    same = F.sum("size").over(Window.partitionBy("source", "roll"))
    last = inside.withColumn("same", same).filter("here - same / 2 <= edge.rest").groupBy("source") \
        .agg(F.max("roll").alias("last_roll"))
    before = edge.select("source", (F.shiftleft(F.col("edge.bucket").cast("long"), 28) - 1).alias("before"))
    cut = before.alias("b").join(last.alias("l"), F.expr("b.source <=> l.source"), "left") \
        .select("b.source", F.coalesce("l.last_roll", "b.before").alias("last_roll"))
    # Without an edge the rest equals the whole source (or nothing is left to take).
    return staged(wanted.alias("w").join(cut.alias("c"), F.expr("w.source <=> c.source"), "left").select(
        "w.source", "source_size", "target", "whole",
        F.coalesce("last_roll", F.when(F.col("rest") > 0, F.lit(1 << 40)).otherwise(F.lit(-1)))
        .alias("last_roll")), "mixing-plan")


def mix_sources(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """``docs`` plus struct ``_mix`` (size, source_size, target, copies): how
    often each row enters the mix of :func:`mixing_plan`, which takes
    ``options``. Rows without text or words have size 0; an empty table stays
    empty; a null source is a source. Any column named ``_mix`` is replaced."""
    plan = mixing_plan(docs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col,
                       **options).select(F.struct("*").alias("_plan"))
    docs = docs.drop("_mix", "_plan")
    extra = (_roll(docs, [id_col, text_col], seed) <= F.col("_plan.last_roll")).cast("int")
    joined = docs.join(plan, docs[source_col].eqNullSafe(F.col("_plan.source")), "left")
    return joined.withColumn("_mix", F.struct(
        word_count(text_col).alias("size"), F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"),
        (F.col("_plan.whole") + extra).alias("copies"))).drop("_plan")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` repeated as often as it is taken."""
    mixed = mix_sources(docs, **options)
    return mixed.filter("_mix.copies > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).drop("_copy", "_mix")
