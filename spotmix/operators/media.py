"""Media upload operators: clean media days, channel totals and the channel gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.functions import CHANNELS
from spotmix.operators.airings import check_measure
from spotmix.operators.kpi import collapse_days

MEDIA_MEASURES = [f"{ch}_{kind}" for ch in CHANNELS for kind in ("spend", "impressions")]


def channel_column(channel: str, measure: str) -> str:
    """The media column a channel contributes for a measure."""
    return f"{channel}_{'spend' if check_measure(measure) == 'cost' else 'impressions'}"


def media_days(media: DataFrame) -> DataFrame:
    """Clean media days: one row per (brand_id, date) whose rows agree."""
    days = collapse_days(media, MEDIA_MEASURES).filter("_agree")
    return days.selectExpr("brand_id", "date", *[f"_lo.{c} AS {c}" for c in MEDIA_MEASURES], "copies")


def media_quarantine(media: DataFrame) -> DataFrame:
    """Media rows of conflicting days, with reason 'conflict'."""
    conflicts = collapse_days(media, MEDIA_MEASURES).filter(~F.col("_agree"))
    return media.join(conflicts.select("brand_id", "date"), ["brand_id", "date"], "left_semi") \
        .withColumn("reason", F.lit("conflict"))


def channel_totals_wide(media: DataFrame) -> DataFrame:
    """One row per brand: the total of every media column over the whole
    upload (repeats and every date included); all-null totals stay null."""
    return media.groupBy("brand_id").agg(*[F.expr(f"sum({c}) AS total_{c}") for c in MEDIA_MEASURES])


def channel_totals(media: DataFrame) -> DataFrame:
    """(brand_id, channel, total_spend, total_impressions), four rows per brand."""
    wide = channel_totals_wide(media)
    rows = F.explode(F.array(*[
        F.struct(F.lit(ch).alias("channel"),
                 F.col(f"total_{ch}_spend").cast("decimal(28,2)").alias("total_spend"),
                 F.col(f"total_{ch}_impressions").cast("bigint").alias("total_impressions"))
        for ch in CHANNELS
    ]))
    return wide.select("brand_id", rows.alias("_c")).select("brand_id", "_c.*")


def channel_activity(media: DataFrame, measure: str = "cost") -> DataFrame:
    """One row per brand with ``active_<channel>``: the measure's total is
    positive (a null total is inactive)."""
    wide = channel_totals_wide(media)
    return wide.selectExpr("brand_id", *[
        f"COALESCE(total_{channel_column(ch, measure)} > 0, false) AS active_{ch}" for ch in CHANNELS])


def channel_activity_both(media: DataFrame) -> DataFrame:
    """Activity under both measures: active_cost_<ch> and active_impressions_<ch>."""
    wide = channel_totals_wide(media)
    return wide.selectExpr("brand_id", *[
        f"COALESCE(total_{channel_column(ch, m)} > 0, false) AS active_{m}_{ch}"
        for m in ("cost", "impressions") for ch in CHANNELS])


def active_channels(media: DataFrame, measure: str = "cost") -> DataFrame:
    """(brand_id, channel, measure, is_active), four rows per brand."""
    totals = channel_totals(media)
    total = F.col("total_spend") if check_measure(measure) == "cost" else F.col("total_impressions")
    return totals.select(
        "brand_id", "channel", F.lit(measure).alias("measure"),
        F.coalesce(total > 0, F.lit(False)).alias("is_active"),
    )
