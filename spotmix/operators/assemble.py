"""Assemble the per-brand day table: calendar, category sums, channels, KPI.

All inputs are keyed by brand (and day), one row per brand and day at most,
so the joins here touch bounded per-brand calendars, never the airing log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotmix.functions import CATEGORIES, CHANNELS, WEEKDAYS, log_offset, log_zero

CATEGORY_RAWS = [f"{name}_raw" for name, _ in CATEGORIES]
CHANNEL_RAWS = [f"{ch}_raw" for ch in CHANNELS]
ALL_RAWS = CATEGORY_RAWS + CHANNEL_RAWS + ["kpi_raw"]
ACTIVE_COLS = [f"active_{ch}" for ch in CHANNELS]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def assemble_days(days: DataFrame, categories: DataFrame, channels: DataFrame,
                  activity: DataFrame, *, starts: DataFrame | None = None, rows: str = "dense",
                  weekdays: bool | Column = True, carry: list[str] = (),
                  day_index: bool | None = None) -> DataFrame:
    """Join the inputs into the unfilled day table.

    days: (brand_id, date, kpi_raw, *carry) clean KPI days with the chosen
    KPI. categories: (brand_id, date, four category raws), one row per day
    with a current airing. channels: (brand_id, date, <channel>_raw) clean
    media days for the chosen measure. activity: (brand_id, active_<channel>).
    starts: (brand_id, start_date); when omitted the start is the brand's
    earliest airing day, taken from ``categories`` in the same pass (a
    per-brand window over its calendar), so the airing log is read once.

    rows='dense' keeps KPI days on or after the start plus earlier KPI days
    with a media day while some channel is active (their day_index and
    weekday flags are null); rows='spine' keeps exactly the calendar days.
    ``day_index`` (default: only for dense rows) numbers calendar days 1..n. ``weekdays`` adds the flags (a per-brand boolean column
    sets them null where it is false). Gaps stay null; ``active_<channel>``
    columns are kept for :func:`fill_missing`. ``carry`` names columns passed
    through to the output: per-brand columns of ``days`` (such as settings),
    further columns of ``categories`` or ``start_date``.
    """
    kpi = days.select("brand_id", "date", "kpi_raw", *[c for c in carry if c in days.columns]) \
        .withColumn("_kpi_day", F.lit(True))
    split = [c for c in carry if c in categories.columns]
    cats = categories.select("brand_id", "date", *CATEGORY_RAWS, *split).withColumn("_aired", F.lit(True))
    if starts is None:
        both = kpi.join(cats, ["brand_id", "date"], "full")
        brand = Window.partitionBy("brand_id")
        first_aired = F.min(F.when(F.col("_aired"), F.col("date"))).over(brand)
        base = both.withColumn("start_date", first_aired).filter(
            F.col("_kpi_day") & F.col("start_date").isNotNull())
    else:
        base = kpi.join(starts.select("brand_id", "start_date"), "brand_id").join(
            cats, ["brand_id", "date"], "left")
    media = channels.select("brand_id", "date", *CHANNEL_RAWS).withColumn("_media_day", F.lit(True))
    on_spine = F.col("date") >= F.col("start_date")
    if rows == "dense":
        base = base.join(media, ["brand_id", "date"], "left").join(activity, "brand_id", "left")
        any_active = _any([F.coalesce(F.col(c), F.lit(False)) for c in ACTIVE_COLS])
        base = base.filter(on_spine | (F.coalesce(F.col("_media_day"), F.lit(False)) & any_active))
    elif rows == "spine":
        base = base.filter(on_spine)
        base = base.join(media, ["brand_id", "date"], "left").join(activity, "brand_id", "left")
    else:
        raise ValueError(f"rows must be 'dense' or 'spine', got {rows!r}")
    base = base.withColumn("_on_spine", on_spine)
    if weekdays is not False:
        base = base.withColumn("_show_weekdays", F.col("_on_spine") if weekdays is True
                               else (F.col("_on_spine") & weekdays))

    cols: list[Column] = [F.col("brand_id"), F.col("date")]
    if day_index if day_index is not None else rows == "dense":
        running = Window.partitionBy("brand_id").orderBy("date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        day_index = F.when(F.col("_on_spine"), F.sum(F.col("_on_spine").cast("int")).over(running))
        cols.append(day_index.cast("int").alias("day_index"))
    exprs = []
    if weekdays is not False:
        exprs += [f"CASE WHEN _show_weekdays THEN CAST(weekday(date) = {i} AS INT) END AS {name}"
                  for i, name in enumerate(WEEKDAYS)]
    exprs += [f"CAST({c} AS DOUBLE) AS {c}" for c in CATEGORY_RAWS]
    exprs += [f"CASE WHEN COALESCE(active_{ch}, false) THEN CAST({ch}_raw AS DOUBLE) END AS {ch}_raw"
              for ch in CHANNELS]
    exprs += ["CAST(kpi_raw AS DOUBLE) AS kpi_raw"]
    exprs += [f"COALESCE({c}, false) AS {c}" for c in ACTIVE_COLS] + list(carry)
    return base.select(*cols, *[F.expr(e) for e in exprs])


def fill_missing(df: DataFrame, weekdays: Column | None = None) -> DataFrame:
    """Nulls become 0 in day_index, weekday flags, category raws, raws of
    active channels and kpi_raw; inactive channels stay null. With a per-brand
    ``weekdays`` column, flags of brands without weekdays stay null."""
    present = set(df.columns)
    fills: dict[str, Column] = {}
    if "day_index" in present:
        fills["day_index"] = F.expr("COALESCE(day_index, 0)")
    for name in WEEKDAYS:
        if name in present:
            filled = F.expr(f"COALESCE({name}, 0)")
            fills[name] = filled if weekdays is None else F.when(weekdays, filled)
    for c in CATEGORY_RAWS + ["kpi_raw"]:
        fills[c] = F.expr(f"COALESCE({c}, 0.0D)")
    for ch in CHANNELS:
        fills[f"{ch}_raw"] = F.expr(f"CASE WHEN active_{ch} THEN COALESCE({ch}_raw, 0.0D) END")
    return df.withColumns(fills)


def add_logs(df: DataFrame, raws: list[str], mode: str = "offset") -> DataFrame:
    """Append <name>_log for each <name>_raw: 'offset' is ln(x + 0.0001),
    'zero' is the zero-guarded ln."""
    fn = {"offset": log_offset, "zero": log_zero}[mode]
    return df.withColumns({r[: -len("_raw")] + "_log": fn(r) for r in raws})


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*ACTIVE_COLS)
