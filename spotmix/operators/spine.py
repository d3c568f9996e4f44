"""The per-brand modelling calendar and its weekday indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotmix.functions import WEEKDAYS, weekday_flags


def date_spine(days: DataFrame, starts: DataFrame) -> DataFrame:
    """(brand_id, date, day_index): each brand's KPI days on or after its
    start, numbered 1..n in date order (KPI days are counted, not elapsed
    days). The window holds one brand's calendar, at most a few thousand
    rows, however many airings the brand has."""
    spine = days.select("brand_id", "date").join(starts.select("brand_id", "start_date"),
                                                 "brand_id")
    spine = spine.filter(F.col("date") >= F.col("start_date"))
    order = Window.partitionBy("brand_id").orderBy("date")
    return spine.select("brand_id", "date", F.row_number().over(order).cast("int").alias("day_index"))


def add_weekdays(df: DataFrame, date: str = "date") -> DataFrame:
    """Append monday..saturday 0/1 flags computed from the date alone."""
    return df.withColumns(weekday_flags(date))


def weekday_indicators(spine: DataFrame) -> DataFrame:
    """(brand_id, date, monday..saturday) for each calendar day."""
    return add_weekdays(spine.select("brand_id", "date")).select("brand_id", "date", *WEEKDAYS)
