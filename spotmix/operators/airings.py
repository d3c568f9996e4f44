"""Airing-log operators: current versions, pricing, categories, daily sums.

The airing log is the large fact table. Every operator here is a single
``groupBy`` with map-side partial aggregation, so only one row per key and
partition crosses the network: per airing id for de-duplication, per brand and
day for the category sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotmix.functions import CATEGORIES, category_flags, effective_cost
from spotmix.functions.columns import category_flags_sql, effective_cost_sql
from spotmix.sources.tables import AIRINGS_SCHEMA

AIRING_COLUMNS = [f.name for f in AIRINGS_SCHEMA.fields]

# Log columns the category flags read.
CATEGORY_INPUTS = ["local_cover_up", "program_analysis", "placement_type"]
MEASURES = ("cost", "impressions")


def check_measure(measure: str) -> str:
    """Accept only the two measures; a typo must not silently mean cost."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")
    return measure


def current_airings(airings: DataFrame, columns: list[str] | None = None,
                    versions: bool = True) -> DataFrame:
    """One row per airing_id: the delivery with the greatest loaded_at.

    ``columns`` limits the carried columns so the scan reads only those.
    ``versions`` counts all delivered rows of the id. Rows that share
    airing_id and loaded_at are identical, so the choice is unique, and the
    result does not depend on arrival order or on exact repeats.

    Numbers, dates and flags are picked column by column, which Spark does in a
    hash table; only rows with text need sorting by id.
    """
    wanted = [c for c in (columns or AIRING_COLUMNS) if c != "airing_id"]
    count = [F.count(F.lit(1)).alias("versions")] if versions else []
    if not any(isinstance(airings.schema[c].dataType, T.StringType) for c in wanted):
        return airings.groupBy("airing_id").agg(*[
            F.expr(f"max_by({c}, loaded_at) AS {c}") for c in wanted], *count)
    out = airings.groupBy("airing_id").agg(F.max_by(F.struct(*wanted), F.col("loaded_at")).alias("_current"), *count)
    return out.select("airing_id", "_current.*", *(["versions"] if versions else []))


def dated_current_airings(airings: DataFrame, columns: list[str] | None = None,
                          versions: bool = False, current: bool = False) -> DataFrame:
    """Current airings with a non-null airing_date (the modelling input).

    ``current=True`` states that ``airings`` already holds one current row per
    airing id (a maintained current-airings table), so no de-duplication runs.
    """
    cols = list(columns or AIRING_COLUMNS)
    if "airing_date" not in cols:
        cols.append("airing_date")
    if current:
        keep = ["airing_id", *[c for c in cols if c != "airing_id"], *(["versions"] if versions else [])]
        return airings.select(*keep).filter(F.col("airing_date").isNotNull())
    return current_airings(airings, cols, versions).filter(F.col("airing_date").isNotNull())


def _sum_type(measure: str) -> str:
    return "decimal(28,2)" if measure == "cost" else "bigint"


def price_airings(current: DataFrame) -> DataFrame:
    """Add effective_cost and used_estimate (cost exactly 0)."""
    return current.withColumns({
        "effective_cost": effective_cost(),
        "used_estimate": F.coalesce(F.col("airing_cost") == 0, F.lit(False)),
    })


def flag_categories(current: DataFrame) -> DataFrame:
    """Add the four overlapping category flags."""
    return current.withColumns(category_flags())


def measure_value_sql(measure: str) -> str:
    """SQL text of the value summed per airing for a measure, null as 0."""
    check_measure(measure)
    if measure == "cost":
        return f"COALESCE({effective_cost_sql()}, CAST(0 AS DECIMAL(18,2)))"
    return "COALESCE(impressions, CAST(0 AS BIGINT))"


FLAG_COLUMNS = [flag for _, flag in CATEGORIES]


def category_inputs(airings: DataFrame, measure: str | None = None, keep: list[str] = ()) -> DataFrame:
    """The row-level values the category sums need: ``value_<measure>`` (the
    priced value or impressions, null as 0) and the four flags, next to the
    keys. They depend on the row alone, so they are computed before
    de-duplication: the shuffle then carries a few fixed-width values instead
    of placement text and raw money columns. ``keep`` names log columns to
    carry along."""
    measures = MEASURES if measure is None else (check_measure(measure),)
    flags = category_flags_sql()
    return airings.select(
        "airing_id", "loaded_at", "brand_id", "airing_date", *keep,
        *[F.expr(f"{measure_value_sql(m)} AS value_{m}") for m in measures],
        *[F.expr(f"{flags[f]} AS {f}") for f in FLAG_COLUMNS])


def category_sum_aggs(measure: str, prefix: str = "", suffix: str = "_raw") -> list[Column]:
    """One conditional sum per category over ``value_<measure>`` and the flag
    columns: a single pass covers all four."""
    t = _sum_type(measure)
    return [
        F.expr(f"CAST(SUM(CASE WHEN {flag} THEN value_{measure} ELSE CAST(0 AS {t}) END) AS {t})")
        .alias(f"{prefix}{name}{suffix}")
        for name, flag in CATEGORIES
    ]


def daily_category_sums(dated: DataFrame, measure: str = "cost") -> DataFrame:
    """(brand_id, date, four category sums) for days with a current airing;
    ``dated`` holds the columns of :func:`category_inputs`."""
    return dated.groupBy("brand_id", F.col("airing_date").alias("date")).agg(
        *category_sum_aggs(measure)
    )


def daily_category_sums_both(dated: DataFrame) -> DataFrame:
    """Both measures in one aggregation: cost_<cat>_raw and impressions_<cat>_raw."""
    return dated.groupBy("brand_id", F.col("airing_date").alias("date")).agg(
        *category_sum_aggs("cost", prefix="cost_"),
        *category_sum_aggs("impressions", prefix="impressions_"),
    )


def airing_inputs(measure: str | None) -> list[str]:
    """Columns of :func:`category_inputs` carried through de-duplication for
    category sums of ``measure`` (None: both)."""
    measures = MEASURES if measure is None else (check_measure(measure),)
    return ["brand_id", "airing_date", "loaded_at", *[f"value_{m}" for m in measures], *FLAG_COLUMNS]


def daily_sums_of_log(airings: DataFrame, measure: str = "cost", current: bool = False) -> DataFrame:
    """Daily category sums straight from an airing log (or, with
    ``current=True``, from a table of current airings)."""
    inputs = category_inputs(airings, measure)
    return daily_category_sums(dated_current_airings(inputs, airing_inputs(measure), current=current),
                               measure)


def earliest_start(dated: DataFrame) -> DataFrame:
    """(brand_id, start_date, airings): earliest current airing date."""
    return dated.groupBy("brand_id").agg(
        F.min("airing_date").alias("start_date"),
        F.count(F.lit(1)).alias("airings"),
    )


def first_listed_start(dated: DataFrame) -> DataFrame:
    """(brand_id, first_airing_id, start_date): first airing in delivery order
    (loaded_at, then airing_id)."""
    first = F.min(F.struct("loaded_at", "airing_id", "airing_date"))
    return dated.groupBy("brand_id").agg(first.alias("_first")).select(
        "brand_id",
        F.col("_first.airing_id").alias("first_airing_id"),
        F.col("_first.airing_date").alias("start_date"),
    )


def validate_airings(airings: DataFrame) -> DataFrame:
    """Add is_valid and reason: 'no_date', else 'no_measure' when cost,
    estimate and impressions are all null."""
    no_measure = (F.col("airing_cost").isNull() & F.col("airing_estimated_value").isNull()
                  & F.col("impressions").isNull())
    reason = (F.when(F.col("airing_date").isNull(), F.lit("no_date"))
              .when(no_measure, F.lit("no_measure")))
    return airings.withColumn("reason", reason).select(
        *AIRING_COLUMNS, F.col("reason").isNull().alias("is_valid"), "reason"
    )
