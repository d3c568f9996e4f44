"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs with declared schemas and returns a lazy
DataFrame (jobs that must persist a table write it under the session's shared
checkpoint folder and return what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmix.functions import CATEGORIES, CHANNELS
from spotmix.operators import airings as air
from spotmix.operators import kpi as kp
from spotmix.operators import media as md
from spotmix.operators import spine as sp
from spotmix.operators.config import config_audit as _config_audit
from spotmix.operators.config import config_in_force as _config_in_force
from spotmix.plans import approx as ap
from spotmix.plans import cuts as ct
from spotmix.plans import exports as ex
from spotmix.plans import feature_reports as fr
from spotmix.plans import features as ft
from spotmix.plans import models as mo
from spotmix.plans import reports as rp
from spotmix.session import table_dir
from spotmix.sources import tables as tb


def _inputs(spark: SparkSession, root: str):
    return tb.read_airings(spark, root), tb.read_kpi(spark, root), tb.read_media(spark, root)


# --- airings --------------------------------------------------------------

def airings_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    from spotmix.streaming.incremental import merge_new_loads
    return merge_new_loads(spark, tb.read_airings(spark, root), table_dir(spark, "current_airings", root))


def effective_cost(spark: SparkSession, root: str) -> DataFrame:
    cols = ["brand_id", "airing_date", "loaded_at", "airing_cost", "airing_estimated_value"]
    dated = air.dated_current_airings(tb.read_airings(spark, root), cols)
    return air.price_airings(dated).select(
        "airing_id", "brand_id", "airing_date", "airing_cost", "airing_estimated_value",
        "effective_cost", "used_estimate")


def airing_categories(spark: SparkSession, root: str) -> DataFrame:
    cols = ["brand_id", "airing_date", "loaded_at", *air.CATEGORY_INPUTS]
    dated = air.dated_current_airings(tb.read_airings(spark, root), cols)
    return air.flag_categories(dated).select(
        "airing_id", "brand_id", "airing_date", "is_local", "is_program", "is_satellite",
        "is_national")


def daily_category_cost(spark: SparkSession, root: str) -> DataFrame:
    return air.daily_sums_of_log(tb.read_airings(spark, root), "cost")


def daily_category_impressions(spark: SparkSession, root: str) -> DataFrame:
    return air.daily_sums_of_log(tb.read_airings(spark, root), "impressions")


def earliest_airing_date(spark: SparkSession, root: str) -> DataFrame:
    dated = air.dated_current_airings(tb.read_airings(spark, root), ["brand_id", "loaded_at"])
    return air.earliest_start(dated)


def first_listed_airing_date(spark: SparkSession, root: str) -> DataFrame:
    dated = air.dated_current_airings(tb.read_airings(spark, root), ["brand_id", "loaded_at"])
    return air.first_listed_start(dated)


# --- KPI and media uploads ------------------------------------------------

def parse_kpi_dates(spark: SparkSession, root: str) -> DataFrame:
    return kp.parse_kpi_dates(tb.read_kpi(spark, root))


def media_days(spark: SparkSession, root: str) -> DataFrame:
    return md.media_days(tb.read_media(spark, root))


def channel_totals(spark: SparkSession, root: str) -> DataFrame:
    return md.channel_totals(tb.read_media(spark, root))


def active_channels(spark: SparkSession, root: str) -> DataFrame:
    return md.active_channels(tb.read_media(spark, root), "cost")


def select_kpi(spark: SparkSession, root: str) -> DataFrame:
    return kp.select_kpi(kp.kpi_days(tb.read_kpi(spark, root)), "sales")


def daily_input_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return rp.daily_input_duplicates(tb.read_kpi(spark, root), tb.read_media(spark, root))


def kpi_date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return kp.kpi_date_styles(tb.read_kpi(spark, root))


def config_audit(spark: SparkSession, root: str) -> DataFrame:
    return _config_audit(tb.read_configs(spark, root))


def config_in_force(spark: SparkSession, root: str) -> DataFrame:
    return _config_in_force(tb.read_configs(spark, root))


# --- calendar -------------------------------------------------------------

def _earliest_starts(spark: SparkSession, root: str) -> DataFrame:
    dated = air.dated_current_airings(tb.read_airings(spark, root), ["brand_id", "loaded_at"])
    return air.earliest_start(dated)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return sp.date_spine(kp.kpi_days(tb.read_kpi(spark, root)), _earliest_starts(spark, root))


def date_spine_first_listed(spark: SparkSession, root: str) -> DataFrame:
    dated = air.dated_current_airings(tb.read_airings(spark, root), ["brand_id", "loaded_at"])
    return sp.date_spine(kp.kpi_days(tb.read_kpi(spark, root)), air.first_listed_start(dated))


def weekday_indicators(spark: SparkSession, root: str) -> DataFrame:
    return sp.weekday_indicators(date_spine(spark, root))


# --- feature tables -------------------------------------------------------

def features_dense_unfilled(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_dense_unfilled(*_inputs(spark, root))


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    return ft.fill_missing_dense(*_inputs(spark, root))


def _dense(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_dense(*_inputs(spark, root))


def features_dense(spark: SparkSession, root: str) -> DataFrame:
    return ex.write_table(spark, _dense(spark, root), table_dir(spark, "features_dense", root))


def features_sparse_raw(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_sparse_raw(*_inputs(spark, root))


def _sparse(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_sparse(*_inputs(spark, root))


def features_sparse(spark: SparkSession, root: str) -> DataFrame:
    return ex.write_table(spark, _sparse(spark, root), table_dir(spark, "features_sparse", root))


def features_impressions_no_weekdays(spark: SparkSession, root: str) -> DataFrame:
    return ft.features_dense(*_inputs(spark, root), measure="impressions", weekdays=False)


def log_zero(spark: SparkSession, root: str) -> DataFrame:
    sparse = ft.features_sparse(*_inputs(spark, root))
    return sparse.select("brand_id", "date", "local_cover_up_log", "program_log",
                         "satellite_variable_log", "national_log", "kpi_log")


def log_offset(spark: SparkSession, root: str) -> DataFrame:
    from spotmix.operators.assemble import add_logs, CATEGORY_RAWS
    daily = daily_category_cost(spark, root)
    return add_logs(daily, CATEGORY_RAWS, "offset").select(
        "brand_id", "date", *[c[:-4] + "_log" for c in CATEGORY_RAWS])


def _by_config(spark: SparkSession, root: str) -> DataFrame:
    settings = _config_in_force(tb.read_configs(spark, root)).filter(F.col("status") == "ok")
    return ft.features_by_settings(*_inputs(spark, root), settings)


def features_by_brand_config(spark: SparkSession, root: str) -> DataFrame:
    return ex.features_by_settings_job(spark, *_inputs(spark, root),
                                       _config_in_force(tb.read_configs(spark, root)),
                                       table_dir(spark, "features_by_brand_config", root))


def ad_length_features(spark: SparkSession, root: str) -> DataFrame:
    return ex.write_table(spark, ct.ad_length_features(*_inputs(spark, root)),
                          table_dir(spark, "ad_length_features", root))


def daypart_features(spark: SparkSession, root: str) -> DataFrame:
    return ex.write_table(spark, ct.daypart_features(*_inputs(spark, root)),
                          table_dir(spark, "daypart_features", root))


def features_by_cut_setting(spark: SparkSession, root: str) -> DataFrame:
    return ct.features_by_cut(_air(spark, root), _by_config(spark, root), ct.cut_settings(tb.read_configs(spark, root)))


# --- reports over the airing log ------------------------------------------

def _air(spark: SparkSession, root: str) -> DataFrame:
    return tb.read_airings(spark, root)


def category_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return rp.category_overlap_counts(_air(spark, root))


def uncategorized_airings(spark: SparkSession, root: str) -> DataFrame:
    return rp.uncategorized_airings(_air(spark, root))


def placement_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return rp.placement_type_profile(_air(spark, root))


def placement_text_variants(spark: SparkSession, root: str) -> DataFrame:
    return rp.placement_text_variants(_air(spark, root))


def cost_fallback_share(spark: SparkSession, root: str) -> DataFrame:
    return rp.cost_fallback_share(_air(spark, root))


def negative_cost_airings(spark: SparkSession, root: str) -> DataFrame:
    return rp.negative_cost_airings(_air(spark, root))


def weekly_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rp.weekly_category_rollup(daily_category_cost(spark, root))


def monthly_brand_media_mix(spark: SparkSession, root: str) -> DataFrame:
    return rp.monthly_brand_media_mix(daily_category_cost(spark, root), tb.read_media(spark, root))


def network_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return rp.network_daily_spend(_air(spark, root), tb.read_networks(spark, root))


def top_networks_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_networks_by_brand(_air(spark, root))


def late_airings_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.late_airings_report(_air(spark, root))


def tv_spend_completeness(spark: SparkSession, root: str) -> DataFrame:
    return rp.tv_spend_completeness(_air(spark, root))


def airings_redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return rp.airings_redelivery_report(_air(spark, root))


def orphan_brand_airings(spark: SparkSession, root: str) -> DataFrame:
    return rp.orphan_brand_airings(_air(spark, root), tb.read_brands(spark, root))


def cpm_by_placement(spark: SparkSession, root: str) -> DataFrame:
    return rp.cpm_by_placement(_air(spark, root))


def ad_length_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return rp.ad_length_daily_counts(_air(spark, root))


def daypart_mix(spark: SparkSession, root: str) -> DataFrame:
    return rp.daypart_mix(_air(spark, root))


def brand_spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return rp.brand_spend_reconciliation(_air(spark, root))


def share_of_tv_spend(spark: SparkSession, root: str) -> DataFrame:
    return rp.share_of_tv_spend(_air(spark, root))


def network_placement_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return rp.network_placement_mismatch(_air(spark, root), tb.read_networks(spark, root))


def airings_without_kpi_day(spark: SparkSession, root: str) -> DataFrame:
    return rp.airings_without_kpi_day(_air(spark, root), tb.read_kpi(spark, root))


def channel_cpm_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rp.channel_cpm_monthly(tb.read_media(spark, root))


# --- checks over the calendar and feature tables ---------------------------

def pre_start_rows(spark: SparkSession, root: str) -> DataFrame:
    return fr.pre_start_rows(*_inputs(spark, root))


def features_long_format(spark: SparkSession, root: str) -> DataFrame:
    return fr.features_long_format(_dense(spark, root))


def features_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return fr.features_quality_checks(_dense(spark, root))


def features_variant_diff(spark: SparkSession, root: str) -> DataFrame:
    return fr.features_variant_diff(_dense(spark, root), _sparse(spark, root))


def feature_moments(spark: SparkSession, root: str) -> DataFrame:
    return fr.feature_moments(_dense(spark, root))


def kpi_category_correlation(spark: SparkSession, root: str) -> DataFrame:
    return fr.kpi_category_correlation(_dense(spark, root))


def brand_data_coverage(spark: SparkSession, root: str) -> DataFrame:
    return fr.brand_data_coverage(tb.read_brands(spark, root), *_inputs(spark, root))


def kpi_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return fr.kpi_gap_days(_air(spark, root), tb.read_kpi(spark, root))


def media_outside_spine(spark: SparkSession, root: str) -> DataFrame:
    return fr.media_outside_spine(*_inputs(spark, root))


def kpi_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return fr.kpi_weekday_profile(_air(spark, root), tb.read_kpi(spark, root))


# --- jobs that write tables -----------------------------------------------

def airings_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ex.ingest_airings(spark, _air(spark, root), table_dir(spark, "airings_ingest", root))


def kpi_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ex.ingest_kpi(spark, tb.read_kpi(spark, root), table_dir(spark, "kpi_ingest", root))


def media_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ex.ingest_media(spark, tb.read_media(spark, root), table_dir(spark, "media_ingest", root))


def features_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    return ex.features_table_upsert(spark, *_inputs(spark, root), table_dir(spark, "feature_table", root))


def busiest_brand(airings: DataFrame) -> int | None:
    """The brand with the most delivered airings (ties: smallest id)."""
    per = airings.groupBy("brand_id").count()
    top = per.orderBy(F.col("count").desc(), "brand_id").limit(1).collect()
    return top[0]["brand_id"] if top else None


def features_single_brand(spark: SparkSession, root: str) -> DataFrame:
    airings = _air(spark, root)
    brand = busiest_brand(airings)
    return ex.features_single_brand(spark, airings, tb.read_kpi(spark, root), tb.read_media(spark, root),
                                    -1 if brand is None else brand, table_dir(spark, "single_brand", root))


def features_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return ex.export_features_csv(spark, _dense(spark, root), table_dir(spark, "features_csv", root))


def features_incremental_restart(spark: SparkSession, root: str) -> DataFrame:
    from spotmix.streaming.incremental import features_incremental
    return features_incremental(spark, *_inputs(spark, root),
                                root=table_dir(spark, "features_incremental", root))


# --- approximate profiles and models --------------------------------------

def approx_distinct_programs(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_distinct_programs(_air(spark, root))


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_cost_quantiles(_air(spark, root))


def approx_top_programs(spark: SparkSession, root: str) -> DataFrame:
    return ap.top_programs(_air(spark, root))


def mmm_ols_fit(spark: SparkSession, root: str) -> DataFrame:
    return mo.mmm_ols_fit(_dense(spark, root))


def mmm_fit_by_brand_config(spark: SparkSession, root: str) -> DataFrame:
    return mo.mmm_fit_by_settings(_by_config(spark, root))


def vif_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return mo.vif_diagnostics(_dense(spark, root))


def vif_feature_pruning(spark: SparkSession, root: str) -> DataFrame:
    return mo.vif_feature_pruning(_dense(spark, root))


def media_contributions(spark: SparkSession, root: str) -> DataFrame:
    return mo.media_contributions(_dense(spark, root), kp.kpi_days(tb.read_kpi(spark, root)))


def mmm_backtest(spark: SparkSession, root: str) -> DataFrame:
    return mo.mmm_backtest(_dense(spark, root), kp.kpi_days(tb.read_kpi(spark, root)))


def mmm_carryover_fit(spark: SparkSession, root: str) -> DataFrame:
    airings, kpi, media = _inputs(spark, root)
    spots = air.daily_sums_of_log(airings, "cost")
    other = md.media_days(media)
    advertising = spots.select("brand_id", "date", *[
        F.col(f"{c}_raw").cast("double").alias(f"{c}_carried") for c, _ in CATEGORIES]).join(
            other.select("brand_id", "date", *[
                F.col(md.channel_column(ch, "cost")).cast("double").alias(f"{ch}_carried") for ch in CHANNELS]),
            ["brand_id", "date"], "full")
    return mo.mmm_carryover_fit(_dense(spark, root), kp.kpi_days(kpi), advertising)
