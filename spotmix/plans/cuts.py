"""Feature tables whose TV categories are cut by spot length or by daypart.

Both have the days, calendar columns, channels and KPI of the dense feature
table; only the category columns are split. The airing log is read once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.functions import CATEGORIES, WEEKDAYS, trim_unicode
from spotmix.operators.airings import (
    airing_inputs,
    category_inputs,
    category_sum_aggs,
    dated_current_airings,
)
from spotmix.operators.assemble import (
    ALL_RAWS,
    CATEGORY_RAWS,
    CHANNEL_RAWS,
    add_logs,
    assemble_days,
    drop_internal,
    fill_missing,
)
from spotmix.plans.features import feature_inputs
from spotmix.session import ensure_checkpoint_dir

# Spot lengths in seconds with columns of their own; all others share 'other'.
AD_LENGTHS = ["15", "30", "60"]
LENGTH_SEGMENTS = [*AD_LENGTHS, "other"]
LENGTH_RAWS = [f"{name}_{segment}_raw" for name, _ in CATEGORIES for segment in LENGTH_SEGMENTS]


def _log_names(raws: list[str]) -> list[str]:
    return [r.removesuffix("_raw") + "_log" for r in raws]


def _dated_with(airings: DataFrame, column: str) -> DataFrame:
    """Dated current airings with their priced value, flags and ``column``."""
    inputs = category_inputs(airings, "cost", keep=[column])
    return dated_current_airings(inputs, [*airing_inputs("cost"), column])


def ad_length_features(airings: DataFrame, kpi: DataFrame, media: DataFrame) -> DataFrame:
    """The dense day table with four columns per category: spots of 15, 30 and
    60 seconds, and spots of any other or unknown length."""
    length = f"CASE WHEN ad_length_sec IN ({', '.join(AD_LENGTHS)}) THEN CAST(ad_length_sec AS STRING) ELSE 'other' END"
    dated = _dated_with(airings, "ad_length_sec").withColumn("segment", F.expr(length))
    sums = [F.expr(f"SUM(CASE WHEN {flag} AND segment = '{segment}' THEN value_cost ELSE 0 END)")
            .alias(f"{name}_{segment}_raw") for name, flag in CATEGORIES for segment in LENGTH_SEGMENTS]
    daily = dated.groupBy("brand_id", F.col("airing_date").alias("date")).agg(*category_sum_aggs("cost"), *sums)
    inputs = replace(feature_inputs(airings, kpi, media), categories=daily)
    days = fill_missing(assemble_days(inputs.days, inputs.categories, inputs.channels, inputs.activity,
                                      carry=LENGTH_RAWS))
    days = days.withColumns({c: F.expr(f"COALESCE(CAST({c} AS DOUBLE), 0.0D)") for c in LENGTH_RAWS})
    raws = [*LENGTH_RAWS, *CHANNEL_RAWS, "kpi_raw"]
    return add_logs(days, raws).select("brand_id", "date", "day_index", *WEEKDAYS, *raws, *_log_names(raws))


def daypart_features(airings: DataFrame, kpi: DataFrame, media: DataFrame) -> DataFrame:
    """The dense day table with one row per day and daypart of the brand.

    Every day has every daypart in which the brand ever aired, a null daypart
    included; categories without an airing there are 0.
    """
    ensure_checkpoint_dir(airings.sparkSession)
    # Read three times below; written once so that the log is read once.
    parts = _dated_with(airings, "daypart").groupBy(
        "brand_id", F.col("airing_date").alias("date"), "daypart").agg(*category_sum_aggs("cost")).checkpoint()
    daily = parts.groupBy("brand_id", "date").agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in CATEGORY_RAWS])
    inputs = replace(feature_inputs(airings, kpi, media), categories=daily)
    days = drop_internal(fill_missing(assemble_days(
        inputs.days, inputs.categories, inputs.channels, inputs.activity))).drop(*CATEGORY_RAWS)
    grid = days.join(parts.select("brand_id", "daypart").distinct(), "brand_id").alias("g")
    same = ((F.col("g.brand_id") == F.col("p.brand_id")) & (F.col("g.date") == F.col("p.date"))
            & F.col("g.daypart").eqNullSafe(F.col("p.daypart")))
    cut = grid.join(parts.alias("p"), same, "left").select(
        "g.*", *[F.expr(f"COALESCE(CAST(p.{c} AS DOUBLE), 0.0D) AS {c}") for c in CATEGORY_RAWS])
    return add_logs(cut, ALL_RAWS).select(
        "brand_id", "date", "daypart", "day_index", *WEEKDAYS, *ALL_RAWS, *_log_names(ALL_RAWS))


def cut_settings(configs: DataFrame) -> DataFrame:
    """(brand_id, cut): the cut that each brand's latest settings name, trimmed
    and lower-cased; null when they name none."""
    latest = configs.groupBy("brand_id").agg(F.max(F.struct("updated_at", "config_id", "config_json")).alias("_l"))
    named = latest.select("brand_id", F.from_json("_l.config_json", "map<string,string>").getItem("cut").alias("cut"))
    return named.select("brand_id", F.lower(trim_unicode("cut")).alias("cut"))


def features_by_cut(airings: DataFrame, features: DataFrame, cuts: DataFrame) -> DataFrame:
    """Each brand's daily TV features under the cut of its own.

    ``features`` are the feature tables by settings, ``cuts`` has (brand_id,
    cut). Every day has a row of cut 'total'. 'ad_length' adds one per spot
    length, 'daypart' one per daypart in which the brand ever aired, null
    included; any other cut adds none. The brand's measure is split, so the
    segments of a day add up to its total."""
    ensure_checkpoint_dir(airings.sparkSession)
    days = features.select("brand_id", "date", "day_index", "measure", *CATEGORY_RAWS).checkpoint()
    chosen = cuts.filter(F.col("cut").isin("ad_length", "daypart")).join(days.select("brand_id", "measure").distinct(), "brand_id")
    length = f"CASE WHEN ad_length_sec IN ({', '.join(AD_LENGTHS)}) THEN CAST(ad_length_sec AS STRING) ELSE 'other' END"
    dated = dated_current_airings(category_inputs(airings, keep=["ad_length_sec", "daypart"]),
                                  [*airing_inputs(None), "ad_length_sec", "daypart"])
    sums = [F.expr(f"SUM(CASE WHEN {flag} THEN CAST(IF(measure = 'cost', value_cost, value_impressions) AS DECIMAL(28,2)) "
                   f"ELSE 0 END) AS {name}_raw") for name, flag in CATEGORIES]
    # Read twice below; written once so that the log is read once.
    parts = dated.join(chosen, "brand_id").withColumn("segment", F.expr(f"IF(cut = 'daypart', daypart, {length})")) \
        .groupBy("brand_id", F.col("airing_date").alias("date"), "cut", "segment").agg(*sums).checkpoint()
    lengths = chosen.filter("cut = 'ad_length'").select(
        "brand_id", "cut", F.explode(F.array(*map(F.lit, LENGTH_SEGMENTS))).alias("segment"))
    segments = parts.filter("cut = 'daypart'").select("brand_id", "cut", "segment").distinct().unionByName(lengths)
    grid = days.drop(*CATEGORY_RAWS).join(segments, "brand_id").alias("g")
    same = ((F.col("g.brand_id") == F.col("p.brand_id")) & (F.col("g.date") == F.col("p.date"))
            & F.col("g.segment").eqNullSafe(F.col("p.segment")))
    split = grid.join(parts.alias("p"), same, "left").select(
        "g.*", *[F.expr(f"COALESCE(CAST(p.{c} AS DOUBLE), 0.0D) AS {c}") for c in CATEGORY_RAWS])
    total = days.withColumns({"cut": F.lit("total"), "segment": F.lit("all")})
    return add_logs(total.unionByName(split), CATEGORY_RAWS).select(
        "brand_id", "date", "cut", "segment", "day_index", "measure", *CATEGORY_RAWS, *_log_names(CATEGORY_RAWS))
