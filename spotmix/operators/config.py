"""Model settings uploads: parse, check and pick the settings in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.functions import KPI_COLUMNS
from spotmix.functions.columns import normalize_kpi_name_col, trim_unicode

# Upload keys and the defaults used when a key is missing.
MEASURE_KEY = "mediaCategoryIndependentVariable"
KPI_KEY = "dependentVariable"
WEEKDAYS_KEY = "includeDayOfWeekVariable"
DEFAULTS = {MEASURE_KEY: "cost", KPI_KEY: "sales", WEEKDAYS_KEY: "true"}


def config_audit(configs: DataFrame) -> DataFrame:
    """One checked row per upload: measure, kpi_column, include_weekdays and
    the first failing check as status ('bad_json', 'bad_measure', 'bad_kpi',
    'bad_weekdays') or 'ok'. A JSON null counts as a missing key."""
    # Inside an array, text after the object is an error instead of ignored.
    found = F.from_json(F.concat(F.lit("["), F.col("config_json"), F.lit("]")), "array<map<string,string>>")
    parsed = configs.withColumn("_found", found).withColumn(
        "_obj", F.when(F.size("_found") == 1, F.col("_found")[0]))
    parsed = parsed.withColumns({
        f"_{key}": F.coalesce(F.col("_obj").getItem(key), F.lit(DEFAULTS[key]))
        for key in (MEASURE_KEY, KPI_KEY, WEEKDAYS_KEY)})

    measure = F.lower(trim_unicode(f"_{MEASURE_KEY}"))
    kpi_name = normalize_kpi_name_col(f"_{KPI_KEY}")
    weekdays_text = F.lower(F.col(f"_{WEEKDAYS_KEY}"))
    good_json = F.col("_obj").isNotNull()
    good_measure = measure.isin("cost", "impressions")
    good_kpi = kpi_name.isin(*KPI_COLUMNS)
    good_weekdays = weekdays_text.isin("true", "false")
    status = (F.when(~good_json, F.lit("bad_json"))
              .when(~good_measure, F.lit("bad_measure"))
              .when(~good_kpi, F.lit("bad_kpi"))
              .when(~good_weekdays, F.lit("bad_weekdays"))
              .otherwise(F.lit("ok")))
    return parsed.select(
        "config_id", "brand_id", "updated_at",
        F.when(good_json & good_measure, measure).alias("measure"),
        F.when(good_json & good_kpi, kpi_name).alias("kpi_column"),
        F.when(good_json & good_weekdays, weekdays_text == "true").alias("include_weekdays"),
        status.alias("status"),
    )


def config_in_force(configs: DataFrame) -> DataFrame:
    """Each brand's latest upload (ties: greater config_id), checked."""
    audited = config_audit(configs)
    latest = audited.groupBy("brand_id").agg(
        F.max(F.struct("updated_at", "config_id", "measure", "kpi_column", "include_weekdays",
                       "status")).alias("_l"))
    return latest.select("brand_id", "_l.config_id", "_l.measure", "_l.kpi_column",
                         "_l.include_weekdays", "_l.status")

