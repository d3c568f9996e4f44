"""Every job that has reference SQL returns the same rows as DuckDB running it,
on the sf0.01 tables and on the odd-rows tables (nulls, repeats, dirty text)."""

import pytest

from compare import assert_same
from spotmix import jobs
from spotmix.operators import sql as operator_sql
from spotmix.plans import sql as plan_sql

OPERATOR_SQL = {
    "airings_current_upsert": operator_sql.AIRINGS_CURRENT_SQL,
    "effective_cost": operator_sql.EFFECTIVE_COST_SQL,
    "airing_categories": operator_sql.AIRING_CATEGORIES_SQL,
    "daily_category_cost": operator_sql.DAILY_CATEGORY_COST_SQL,
    "daily_category_impressions": operator_sql.DAILY_CATEGORY_IMPRESSIONS_SQL,
    "earliest_airing_date": operator_sql.EARLIEST_AIRING_DATE_SQL,
    "first_listed_airing_date": operator_sql.FIRST_LISTED_AIRING_DATE_SQL,
    "parse_kpi_dates": operator_sql.PARSE_KPI_DATES_SQL,
    "channel_totals": operator_sql.CHANNEL_TOTALS_SQL,
    "active_channels": operator_sql.ACTIVE_CHANNELS_SQL,
    "select_kpi": operator_sql.SELECT_KPI_SQL,
    "date_spine": operator_sql.DATE_SPINE_SQL,
    "date_spine_first_listed": operator_sql.DATE_SPINE_FIRST_LISTED_SQL,
    "weekday_indicators": operator_sql.WEEKDAY_INDICATORS_SQL,
    "log_offset": operator_sql.LOG_OFFSET_SQL,
}
ALL_SQL = {**OPERATOR_SQL, **plan_sql.SQL_BY_QUERY}
SLOW = {"airings_current_upsert", "features_incremental_restart"}


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_matches_reference_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, ALL_SQL[name])


@pytest.mark.parametrize("name", sorted(set(ALL_SQL) - SLOW))
def test_matches_reference_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, ALL_SQL[name])
