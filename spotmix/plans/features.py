"""Feature tables: the regression-ready day table per brand, in its variants.

``features_dense`` follows the original method: calendar from the earliest
airing, earlier KPI days brought back by active media channels, gaps filled
with 0 and offset logs of every raw. ``features_sparse`` is the alternative:
calendar from the first-delivered airing, gaps kept null and zero-guarded logs
of the category and KPI columns only.

The airing log is read once per table: one de-duplicating aggregation by
airing id, then one conditional aggregation per brand and day. Everything
after that has one row per brand and day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmix.functions import CATEGORIES, CHANNELS, KPI_COLUMNS, WEEKDAYS
from spotmix.operators.airings import (
    airing_inputs,
    category_inputs,
    check_measure,
    daily_category_sums,
    daily_category_sums_both,
    dated_current_airings,
    first_listed_start,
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
from spotmix.operators.kpi import check_kpi_name, kpi_days
from spotmix.operators.media import channel_activity, channel_activity_both, channel_column, media_days

DENSE_COLUMNS = (["brand_id", "date", "day_index", *WEEKDAYS] + ALL_RAWS
                 + [r[:-4] + "_log" for r in ALL_RAWS])


@dataclass
class FeatureInputs:
    """The intermediate per-brand tables a feature table is built from."""

    days: DataFrame        # (brand_id, date, kpi_raw)
    starts: DataFrame | None  # (brand_id, start_date); None: the earliest airing day
    categories: DataFrame  # (brand_id, date, <category>_raw)
    channels: DataFrame    # (brand_id, date, <channel>_raw)
    activity: DataFrame    # (brand_id, active_<channel>)


def feature_inputs(airings: DataFrame, kpi: DataFrame, media: DataFrame, *,
                   measure: str = "cost", kpi_name: str = "sales",
                   start: str = "earliest", current: bool = False) -> FeatureInputs:
    """Clean and aggregate the three uploads for one measure and KPI.
    ``current=True``: ``airings`` is already one current row per airing id."""
    check_measure(measure)
    kpi_col = check_kpi_name(kpi_name)
    dated = dated_current_airings(category_inputs(airings, measure), airing_inputs(measure),
                                  current=current)
    daily = daily_category_sums(dated, measure)
    if start == "earliest":
        starts = None
    elif start == "first_listed":
        starts = first_listed_start(dated)
    else:
        raise ValueError(f"start must be 'earliest' or 'first_listed', got {start!r}")
    days = kpi_days(kpi).select("brand_id", "date", F.col(kpi_col).alias("kpi_raw"))
    channels = media_days(media).select(
        "brand_id", "date", *[F.col(channel_column(ch, measure)).alias(f"{ch}_raw") for ch in CHANNELS]
    )
    return FeatureInputs(days, starts, daily, channels, channel_activity(media, measure))


def _assemble(inputs: FeatureInputs, **kwargs) -> DataFrame:
    return assemble_days(inputs.days, inputs.categories, inputs.channels, inputs.activity,
                         starts=inputs.starts, **kwargs)


def features_dense_unfilled(airings: DataFrame, kpi: DataFrame, media: DataFrame, *,
                            measure: str = "cost", kpi_name: str = "sales",
                            weekdays: bool = True) -> DataFrame:
    """The dense day table before any fill or log: gaps are null."""
    inputs = feature_inputs(airings, kpi, media, measure=measure, kpi_name=kpi_name)
    return drop_internal(_assemble(inputs, rows="dense", weekdays=weekdays))


def fill_missing_dense(airings: DataFrame, kpi: DataFrame, media: DataFrame) -> DataFrame:
    """The unfilled dense table with its gaps filled with 0 (no logs)."""
    inputs = feature_inputs(airings, kpi, media)
    return drop_internal(fill_missing(_assemble(inputs, rows="dense")))


def features_dense(airings: DataFrame, kpi: DataFrame, media: DataFrame, *,
                   measure: str = "cost", kpi_name: str = "sales",
                   weekdays: bool = True, current: bool = False) -> DataFrame:
    """The regression-ready dense day table: filled raws and offset logs."""
    inputs = feature_inputs(airings, kpi, media, measure=measure, kpi_name=kpi_name,
                            current=current)
    filled = fill_missing(_assemble(inputs, rows="dense", weekdays=weekdays))
    return drop_internal(add_logs(filled, ALL_RAWS, "offset"))


def features_sparse_raw(airings: DataFrame, kpi: DataFrame, media: DataFrame, *,
                        measure: str = "cost", kpi_name: str = "sales",
                        weekdays: bool = True) -> DataFrame:
    """Exactly the first-listed calendar days, gaps null, no index or logs."""
    inputs = feature_inputs(airings, kpi, media, measure=measure, kpi_name=kpi_name,
                            start="first_listed")
    return drop_internal(_assemble(inputs, rows="spine", weekdays=weekdays))


def features_sparse(airings: DataFrame, kpi: DataFrame, media: DataFrame, **kwargs) -> DataFrame:
    """The alternative table: zero-guarded logs of categories and KPI only."""
    return add_logs(features_sparse_raw(airings, kpi, media, **kwargs),
                    CATEGORY_RAWS + ["kpi_raw"], "zero")


def _pick(choice: Column, options: dict[str, Column]) -> Column:
    """The option named by a per-row setting."""
    expr = None
    for name, col in options.items():
        expr = F.when(choice == name, col) if expr is None else expr.when(choice == name, col)
    return expr


def features_by_settings(airings: DataFrame, kpi: DataFrame, media: DataFrame,
                         settings: DataFrame, current: bool = False) -> DataFrame:
    """Dense features per brand under that brand's own settings.

    settings: (brand_id, measure, kpi_column, include_weekdays), one row per
    brand to model; brands without a row give no rows. Both measures are
    summed in the same single pass over the airings, then picked per brand.
    ``current=True``: every row of ``airings`` is an airing of its own.
    """
    settings = settings.select("brand_id", "measure", "kpi_column", "include_weekdays")
    dated = dated_current_airings(category_inputs(airings), airing_inputs(None), current=current)
    daily = daily_category_sums_both(dated)
    measure = F.col("measure")
    categories = daily.join(settings.select("brand_id", "measure"), "brand_id").select(
        "brand_id", "date",
        *[_pick(measure, {m: F.col(f"{m}_{name}_raw").cast("double") for m in ("cost", "impressions")})
          .alias(f"{name}_raw") for name, _ in CATEGORIES])
    days = kpi_days(kpi).join(settings, "brand_id").select(
        "brand_id", "date", "measure", "kpi_column", "include_weekdays",
        _pick(F.col("kpi_column"), {k: F.col(k).cast("double") for k in KPI_COLUMNS}).alias("kpi_raw"))
    channels = media_days(media).join(settings.select("brand_id", "measure"), "brand_id").select(
        "brand_id", "date",
        *[_pick(measure, {m: F.col(channel_column(ch, m)).cast("double") for m in ("cost", "impressions")})
          .alias(f"{ch}_raw") for ch in CHANNELS])
    activity = channel_activity_both(media).join(settings.select("brand_id", "measure"), "brand_id")
    activity = activity.select("brand_id", *[
        _pick(measure, {m: F.col(f"active_{m}_{ch}") for m in ("cost", "impressions")})
        .alias(f"active_{ch}") for ch in CHANNELS])
    assembled = assemble_days(days, categories, channels, activity, rows="dense",
                              weekdays=F.col("include_weekdays"),
                              carry=["measure", "kpi_column", "include_weekdays"])
    filled = fill_missing(assembled, weekdays=F.col("include_weekdays"))
    out = add_logs(filled, ALL_RAWS, "offset")
    return drop_internal(out).select(*DENSE_COLUMNS, "measure", "kpi_column")


# Option sets of the two feature tables; any option can be overridden.
PRESETS = {
    "dense": {"measure": "cost", "kpi_column": "sales", "include_weekdays": True,
              "start": "earliest", "day_index": True, "join": "outer", "fill_missing": True,
              "log_mode": "offset", "log_channels": True},
    "sparse": {"measure": "cost", "kpi_column": "sales", "include_weekdays": True,
               "start": "first_listed", "day_index": False, "join": "left", "fill_missing": False,
               "log_mode": "zero", "log_channels": False},
}


def media_features(airings: DataFrame, kpi: DataFrame, media: DataFrame, preset: str = "dense",
                   **options) -> DataFrame:
    """The day table under a preset, with any option overridden.

    Options: measure ('cost' or 'impressions'), kpi_column, include_weekdays,
    start ('earliest' or 'first_listed' airing), day_index, join ('outer'
    also keeps earlier KPI days brought in by active channels, 'left' keeps
    exactly the calendar days), fill_missing, log_mode ('offset', 'zero' or
    None) and log_channels (whether channel raws get logs too).
    """
    if preset not in PRESETS:
        raise ValueError(f"preset must be one of {sorted(PRESETS)}, got {preset!r}")
    unknown = set(options) - set(PRESETS[preset])
    if unknown:
        raise ValueError(f"unknown options {sorted(unknown)}")
    o = {**PRESETS[preset], **options}
    if o["join"] not in ("outer", "left"):
        raise ValueError(f"join must be 'outer' or 'left', got {o['join']!r}")
    inputs = feature_inputs(airings, kpi, media, measure=o["measure"], kpi_name=o["kpi_column"],
                            start=o["start"])
    df = _assemble(inputs, rows="dense" if o["join"] == "outer" else "spine",
                   weekdays=o["include_weekdays"], day_index=o["day_index"])
    if o["fill_missing"]:
        df = fill_missing(df)
    if o["log_mode"] is not None:
        raws = CATEGORY_RAWS + (CHANNEL_RAWS if o["log_channels"] else []) + ["kpi_raw"]
        df = add_logs(df, raws, o["log_mode"])
    return drop_internal(df)
