"""Declared schemas and readers for the input tables.

Tables are read with an explicit schema, so a missing or retyped column fails
at the scan instead of deep inside a job, and Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

AIRINGS_SCHEMA = T.StructType([
    T.StructField("airing_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("network_id", T.LongType()),
    T.StructField("creative_id", T.LongType()),
    T.StructField("airing_date", T.DateType()),
    T.StructField("aired_at", T.TimestampType()),
    T.StructField("airing_cost", MONEY),
    T.StructField("airing_estimated_value", MONEY),
    T.StructField("impressions", T.LongType()),
    T.StructField("local_cover_up", T.IntegerType()),
    T.StructField("program_analysis", T.IntegerType()),
    T.StructField("placement_type", T.StringType()),
    T.StructField("daypart", T.StringType()),
    T.StructField("ad_length_sec", T.IntegerType()),
    T.StructField("program_title", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

KPI_SCHEMA = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("order_count", T.LongType()),
    T.StructField("site_visits", T.LongType()),
    T.StructField("new_accounts", T.LongType()),
])

MEDIA_SCHEMA = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("vod_spend", MONEY),
    T.StructField("vod_impressions", T.LongType()),
    T.StructField("ott_spend", MONEY),
    T.StructField("ott_impressions", T.LongType()),
    T.StructField("hulu_spend", MONEY),
    T.StructField("hulu_impressions", T.LongType()),
    T.StructField("other_tv_spend", MONEY),
    T.StructField("other_tv_impressions", T.LongType()),
])

BRANDS_SCHEMA = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("advertiser_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("config_json", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

NETWORKS_SCHEMA = T.StructType([
    T.StructField("network_id", T.LongType()),
    T.StructField("network_code", T.StringType()),
    T.StructField("network_name", T.StringType()),
    T.StructField("default_placement", T.StringType()),
    T.StructField("owner_group", T.StringType()),
    T.StructField("launched_on", T.DateType()),
])

SCHEMAS = {
    "tv_airings": AIRINGS_SCHEMA,
    "kpi_daily": KPI_SCHEMA,
    "media_daily": MEDIA_SCHEMA,
    "brands": BRANDS_SCHEMA,
    "model_configs": CONFIGS_SCHEMA,
    "networks": NETWORKS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def read_airings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tv_airings")


def read_kpi(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kpi_daily")


def read_media(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_daily")


def read_brands(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brands")


def read_configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_configs")


def read_networks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "networks")
