"""KPI upload operators: date parsing, cleaning and KPI selection.

KPI and media uploads are daily per brand, so every group here is one brand
and day: groups stay tiny however large the inputs grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.functions import KPI_COLUMNS, day_style, normalize_kpi_name, parse_day_text
from spotmix.functions.columns import trim_unicode


def parse_kpi_dates(kpi: DataFrame) -> DataFrame:
    """Every upload row with its parsed ``date`` and ``parsed`` flag."""
    date = parse_day_text("date_text")
    return kpi.withColumn("date", date).select(
        "brand_id", "date_text", "date", F.col("date").isNotNull().alias("parsed"), *KPI_COLUMNS
    )


def collapse_days(rows: DataFrame, values: list[str]) -> DataFrame:
    """Group by (brand_id, date): copies, and whether every row carries the
    same values (nulls equal), with those values when they agree."""
    fields = ", ".join(values)
    grouped = rows.groupBy("brand_id", "date").agg(
        F.expr("count(1) AS copies"),
        F.expr(f"min(struct({fields})) AS _lo"),
        F.expr(f"max(struct({fields})) AS _hi"),
    )
    return grouped.withColumn("_agree", F.expr("_lo <=> _hi"))


def kpi_days(kpi: DataFrame) -> DataFrame:
    """Clean KPI days: one row per (brand_id, date) whose rows agree."""
    parsed = parse_kpi_dates(kpi).filter("parsed")
    days = collapse_days(parsed, KPI_COLUMNS).filter("_agree")
    return days.selectExpr("brand_id", "date", *[f"_lo.{c} AS {c}" for c in KPI_COLUMNS], "copies")


def kpi_quarantine(kpi: DataFrame) -> DataFrame:
    """Upload rows kept out of the KPI days, with reason 'bad_date' or 'conflict'."""
    parsed = parse_kpi_dates(kpi)
    good = parsed.filter("parsed")
    conflicts = collapse_days(good, KPI_COLUMNS).filter(~F.col("_agree")).select("brand_id", "date")
    bad = parsed.filter(~F.col("parsed")).withColumn("reason", F.lit("bad_date"))
    clash = good.join(conflicts, ["brand_id", "date"], "left_semi").withColumn(
        "reason", F.lit("conflict")
    )
    return bad.unionByName(clash).drop("parsed")


def check_kpi_name(kpi_name: str) -> str:
    """Normalise a KPI name and require one of the KPI columns."""
    if kpi_name is None:
        raise ValueError("a KPI name is required")
    name = normalize_kpi_name(kpi_name)
    if name not in KPI_COLUMNS:
        raise ValueError(f"unknown KPI {kpi_name!r}: expected one of {KPI_COLUMNS}")
    return name


def select_kpi(days: DataFrame, kpi_name: str = "sales") -> DataFrame:
    """(brand_id, date, kpi_raw double) from the clean KPI days."""
    name = check_kpi_name(kpi_name)
    return days.select("brand_id", "date", F.col(name).cast("double").alias("kpi_raw"))


def kpi_date_styles(kpi: DataFrame) -> DataFrame:
    """Per (brand_id, style): rows, padded rows and the parsed date range."""
    text = F.col("date_text")
    date = parse_day_text("date_text")
    style = F.when(date.isNotNull(), day_style("date_text")).otherwise(F.lit("invalid"))
    padded = (text.isNotNull() & (trim_unicode("date_text") != text)).cast("int")
    rows = kpi.select("brand_id", style.alias("style"), padded.alias("padded"), date.alias("date"))
    return rows.groupBy("brand_id", "style").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("padded").cast("bigint").alias("padded"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
