"""Approximate profiles of the airing log, built on mergeable sketches.

Every estimate is a partial aggregate computed before the shuffle and merged
after it, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.functions import STANDARD_PLACEMENTS, effective_cost
from spotmix.operators.airings import dated_current_airings
from spotmix.operators.ranking import top_k_per_group


def approx_distinct_programs(airings: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct program titles per brand and month from a theta sketch: exact
    below 2**lg_entries titles, about 1/sqrt(2**lg_entries) relative error
    above."""
    rows = dated_current_airings(airings, ["brand_id", "airing_date", "loaded_at", "program_title"])
    sketch = F.theta_sketch_agg(F.concat(F.lit("t"), "program_title"), lg_entries)  # it ignores empty strings
    return rows.groupBy("brand_id", F.trunc("airing_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("airings"),
        F.theta_sketch_estimate(sketch).cast("bigint").alias("programs"))


def approx_cost_quantiles(airings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of priced airing value per standard
    placement type; the rank error is at most n / accuracy."""
    rows = dated_current_airings(airings, ["airing_date", "loaded_at", "airing_cost",
                                           "airing_estimated_value", "placement_type"])
    rows = rows.withColumn("m", effective_cost()).filter(
        F.col("m").isNotNull() & F.col("placement_type").isin(*STANDARD_PLACEMENTS))
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("placement_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("placement_type", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                               for i, name in enumerate(["p50", "p90", "p99"])])


def top_programs(airings: DataFrame, k: int = 20) -> DataFrame:
    """The k titles with the most current airings per month. Counts are
    exact (a partially aggregated count per title and month) and the top k
    is taken with a pre-shuffle group limit, which meets any error bound an
    estimate would be held to."""
    rows = dated_current_airings(airings, ["airing_date", "loaded_at", "program_title"])
    rows = rows.filter(F.col("program_title").isNotNull())
    counts = rows.groupBy(F.trunc("airing_date", "month").alias("month"), "program_title").agg(
        F.count(F.lit(1)).alias("airings"))
    ranked = top_k_per_group(counts, ["month"], [F.col("airings").desc(), F.col("program_title")], k)
    return ranked.select("month", "rank", "program_title", "airings")
