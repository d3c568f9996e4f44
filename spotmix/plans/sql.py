"""Reference SQL (DuckDB dialect) for the feature tables and their checks.

Built from the shared fragments in :mod:`spotmix.operators.sql`; each
constant states one job's result independently of the Spark plan.
"""

from __future__ import annotations

from spotmix.functions import CATEGORIES, CHANNELS, KPI_COLUMNS
from spotmix.operators.sql import (
    CHANNEL_ACTIVITY,
    DAILY_BOTH,
    DAILY_COST,
    DAILY_IMPRESSIONS,
    FIRST_STARTS,
    KPI_DAYS,
    KPI_PARSED,
    MEDIA_COLUMNS,
    MEDIA_DAYS,
    PRICED_AIRINGS,
    STARTS,
    with_,
)

CATS = [c for c, _ in CATEGORIES]
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]

def _log(expr: str, mode: str) -> str:
    if mode == "offset":
        return f"CASE WHEN {expr} + 0.0001 > 0 THEN ln({expr} + 0.0001) END"
    return f"CASE WHEN {expr} = 0 THEN 0.0 WHEN {expr} > 0 THEN ln({expr}) END"

def feature_sql(*, measure: str = "cost", weekdays: bool = True, fill: bool = True,
                logs: str | None = "offset", rows: str = "dense",
                kpi: str = "sales") -> str:
    """One variant of the day table as a DuckDB query."""
    daily_frag, daily = ((DAILY_COST, "daily_cost") if measure == "cost"
                         else (DAILY_IMPRESSIONS, "daily_impressions"))
    kind = "spend" if measure == "cost" else "impressions"
    act = "cost" if measure == "cost" else "impressions"
    start_frag, starts = (STARTS, "starts") if rows == "dense" else (FIRST_STARTS, "first_starts")
    any_active = " OR ".join(f"a.{act}_{ch}" for ch in CHANNELS)
    keep = ("on_spine OR (media_day AND COALESCE(" + any_active + ", false))"
            if rows == "dense" else "on_spine")
    base = f"""
base AS (
  SELECT k.brand_id, k.date, k.{kpi} AS kpi_value, k.date >= s.start_date AS on_spine,
    md.brand_id IS NOT NULL AS media_day,
    {", ".join(f"md.{ch}_{kind} AS {ch}_value" for ch in CHANNELS)},
    {", ".join(f"COALESCE(a.{act}_{ch}, false) AS active_{ch}" for ch in CHANNELS)}
  FROM kpi_days k JOIN {starts} s ON s.brand_id = k.brand_id
  LEFT JOIN media_days md ON md.brand_id = k.brand_id AND md.date = k.date
  LEFT JOIN activity a ON a.brand_id = k.brand_id
  WHERE {keep}
),
indexed AS (
  SELECT *, CASE WHEN on_spine THEN row_number() OVER (PARTITION BY brand_id, on_spine ORDER BY date) END
    AS idx
  FROM base
)"""
    zero = (lambda e, z: f"COALESCE({e}, {z})") if fill else (lambda e, z: e)
    cols = ["i.brand_id", "i.date"]
    if rows == "dense":
        cols.append(f"CAST({zero('idx', '0')} AS INTEGER) AS day_index")
    if weekdays:
        cols += [f"CAST({zero(f'CASE WHEN on_spine THEN (isodow(i.date) = {n + 1})::INT END', '0')}"
                 f" AS INTEGER) AS {d}" for n, d in enumerate(WEEKDAY_NAMES)]
    cols += [f"CAST({zero(f'd.{c}_raw', '0')} AS DOUBLE) AS {c}_raw" for c in CATS]
    cols += [f"CASE WHEN active_{ch} THEN CAST({zero(f'{ch}_value', '0')} AS DOUBLE) END AS {ch}_raw"
             for ch in CHANNELS]
    cols.append(f"CAST({zero('kpi_value', '0')} AS DOUBLE) AS kpi_raw")
    body = f"""
assembled AS (
  SELECT {", ".join(cols)}
  FROM indexed i LEFT JOIN {daily} d ON d.brand_id = i.brand_id AND d.date = i.date
)"""
    sql = with_(daily_frag, start_frag, KPI_DAYS, MEDIA_DAYS, CHANNEL_ACTIVITY, base, body)
    if logs is None:
        return sql + "\nSELECT * FROM assembled"
    raws = [f"{c}_raw" for c in CATS] + ([f"{ch}_raw" for ch in CHANNELS] if logs == "offset" else [])
    raws.append("kpi_raw")
    return sql + "\nSELECT *, " + ", ".join(
        f"{_log(r, logs)} AS {r[:-4]}_log" for r in raws) + "\nFROM assembled"

FEATURES_DENSE_SQL = feature_sql()
FEATURES_DENSE_UNFILLED_SQL = feature_sql(fill=False, logs=None)
FILL_MISSING_SQL = feature_sql(logs=None)
FEATURES_SPARSE_RAW_SQL = feature_sql(rows="spine", fill=False, logs=None)
FEATURES_SPARSE_SQL = feature_sql(rows="spine", fill=False, logs="zero")
FEATURES_IMPRESSIONS_NO_WEEKDAYS_SQL = feature_sql(measure="impressions", weekdays=False)
LOG_ZERO_SQL = ("SELECT brand_id, date, " + ", ".join(f"{c}_log" for c in CATS)
                + ", kpi_log FROM (" + FEATURES_SPARSE_SQL + ") t")

KPI_INGEST_SQL = with_(KPI_DAYS) + "\nSELECT * FROM kpi_days"
MEDIA_INGEST_SQL = with_(MEDIA_DAYS) + "\nSELECT * FROM media_days"

def _versions(cols: list[str]) -> str:
    return "count(DISTINCT " + " || '|' || ".join(
        f"COALESCE(CAST({c} AS VARCHAR), '~')" for c in cols) + ")"

DAILY_INPUT_DUPLICATES_SQL = with_(KPI_PARSED) + f"""
SELECT 'kpi' AS source, brand_id, date, count(*) AS rows, {_versions(KPI_COLUMNS)} AS versions,
  {_versions(KPI_COLUMNS)} > 1 AS conflict
FROM kpi_parsed WHERE date IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
UNION ALL
SELECT 'media', brand_id, date, count(*), {_versions(MEDIA_COLUMNS)}, {_versions(MEDIA_COLUMNS)} > 1
FROM media_daily GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

# Settings uploads: JSON object check, defaults, normalisation, first failure.
_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"
CONFIG_AUDIT = f"""
cfg_raw AS (
  SELECT config_id, brand_id, updated_at,
    COALESCE(json_type(CASE WHEN json_valid(config_json) THEN config_json END) = 'OBJECT', false)
      AS good_json,
    CASE WHEN json_valid(config_json) THEN config_json END AS j
  FROM model_configs
),
cfg_vals AS (
  SELECT *,
    lower(regexp_replace(COALESCE(json_extract_string(j, '$.mediaCategoryIndependentVariable'), 'cost'),
      '^{_WS}+|{_WS}+$', '', 'g')) AS measure_v,
    regexp_replace(lower(regexp_replace(COALESCE(json_extract_string(j, '$.dependentVariable'), 'sales'),
      '^{_WS}+|{_WS}+$', '', 'g')), '{_WS}+', '_', 'g') AS kpi_v,
    lower(COALESCE(json_extract_string(j, '$.includeDayOfWeekVariable'), 'true')) AS wd_v
  FROM cfg_raw
),
config_audit AS (
  SELECT config_id, brand_id, updated_at,
    CASE WHEN good_json AND measure_v IN ('cost', 'impressions') THEN measure_v END AS measure,
    CASE WHEN good_json AND kpi_v IN ({", ".join(f"'{k}'" for k in KPI_COLUMNS)}) THEN kpi_v END
      AS kpi_column,
    CASE WHEN good_json AND wd_v IN ('true', 'false') THEN wd_v = 'true' END AS include_weekdays,
    CASE WHEN NOT good_json THEN 'bad_json'
         WHEN measure_v NOT IN ('cost', 'impressions') THEN 'bad_measure'
         WHEN kpi_v NOT IN ({", ".join(f"'{k}'" for k in KPI_COLUMNS)}) THEN 'bad_kpi'
         WHEN wd_v NOT IN ('true', 'false') THEN 'bad_weekdays'
         ELSE 'ok' END AS status
  FROM cfg_vals
)"""

CONFIG_AUDIT_SQL = with_(CONFIG_AUDIT) + "\nSELECT * FROM config_audit"

CONFIG_IN_FORCE = CONFIG_AUDIT + """,
config_in_force AS (
  SELECT brand_id, config_id, measure, kpi_column, include_weekdays, status FROM config_audit
  QUALIFY row_number() OVER (PARTITION BY brand_id ORDER BY updated_at DESC, config_id DESC) = 1
)"""

CONFIG_IN_FORCE_SQL = with_(CONFIG_IN_FORCE) + "\nSELECT * FROM config_in_force"

def _by_config_sql() -> str:
    any_active = " OR ".join(f"act_{ch}" for ch in CHANNELS)
    pick_kpi = "CASE c.kpi_column " + " ".join(
        f"WHEN '{k}' THEN CAST(k.{k} AS DOUBLE)" for k in KPI_COLUMNS) + " END"
    base = f"""
settings AS (SELECT * FROM config_in_force WHERE status = 'ok'),
starts2 AS (SELECT brand_id, min(date) AS start_date FROM daily_cost GROUP BY 1),
base AS (
  SELECT k.brand_id, k.date, c.measure, c.kpi_column, c.include_weekdays,
    {pick_kpi} AS kpi_value,
    k.date >= s.start_date AS on_spine, md.brand_id IS NOT NULL AS media_day,
    {", ".join(f"CASE WHEN c.measure = 'cost' THEN CAST(md.{ch}_spend AS DOUBLE) ELSE CAST(md.{ch}_impressions AS DOUBLE) END AS {ch}_value" for ch in CHANNELS)},
    {", ".join(f"COALESCE(CASE WHEN c.measure = 'cost' THEN a.cost_{ch} ELSE a.impressions_{ch} END, false) AS act_{ch}" for ch in CHANNELS)}
  FROM kpi_days k JOIN starts2 s ON s.brand_id = k.brand_id
  JOIN settings c ON c.brand_id = k.brand_id
  LEFT JOIN media_days md ON md.brand_id = k.brand_id AND md.date = k.date
  LEFT JOIN activity a ON a.brand_id = k.brand_id
  WHERE k.date >= s.start_date OR (md.brand_id IS NOT NULL AND ({any_active}))
),
indexed AS (
  SELECT *, CASE WHEN on_spine THEN row_number() OVER (PARTITION BY brand_id, on_spine ORDER BY date) END AS idx
  FROM base
),
assembled AS (
  SELECT i.brand_id, i.date, CAST(COALESCE(idx, 0) AS INTEGER) AS day_index,
    {", ".join(f"CASE WHEN include_weekdays THEN CAST(CASE WHEN on_spine AND isodow(i.date) = {n + 1} THEN 1 ELSE 0 END AS INTEGER) END AS {d}" for n, d in enumerate(WEEKDAY_NAMES))},
    {", ".join(f"CAST(COALESCE(CASE WHEN measure = 'cost' THEN CAST(dc.{c}_raw AS DOUBLE) ELSE CAST(di.{c}_raw AS DOUBLE) END, 0) AS DOUBLE) AS {c}_raw" for c in CATS)},
    {", ".join(f"CASE WHEN act_{ch} THEN COALESCE({ch}_value, 0) END AS {ch}_raw" for ch in CHANNELS)},
    COALESCE(kpi_value, 0) AS kpi_raw, measure, kpi_column
  FROM indexed i
  LEFT JOIN daily_cost dc ON dc.brand_id = i.brand_id AND dc.date = i.date
  LEFT JOIN daily_impressions di ON di.brand_id = i.brand_id AND di.date = i.date
)"""
    raws = [f"{c}_raw" for c in CATS] + [f"{ch}_raw" for ch in CHANNELS] + ["kpi_raw"]
    head = ["brand_id", "date", "day_index", *WEEKDAY_NAMES, *raws]
    return (with_(DAILY_BOTH, KPI_DAYS, MEDIA_DAYS, CHANNEL_ACTIVITY, CONFIG_IN_FORCE, base)
            + "\nSELECT " + ", ".join(head) + ", "
            + ", ".join(f"{_log(r, 'offset')} AS {r[:-4]}_log" for r in raws)
            + ", measure, kpi_column FROM assembled")

FEATURES_BY_BRAND_CONFIG_SQL = _by_config_sql()

SQL_BY_QUERY = {
    "features_dense": FEATURES_DENSE_SQL,
    "features_dense_unfilled": FEATURES_DENSE_UNFILLED_SQL,
    "fill_missing": FILL_MISSING_SQL,
    "features_sparse_raw": FEATURES_SPARSE_RAW_SQL,
    "features_sparse": FEATURES_SPARSE_SQL,
    "features_impressions_no_weekdays": FEATURES_IMPRESSIONS_NO_WEEKDAYS_SQL,
    "log_zero": LOG_ZERO_SQL,
    "config_audit": CONFIG_AUDIT_SQL,
    "config_in_force": CONFIG_IN_FORCE_SQL,
    "features_by_brand_config": FEATURES_BY_BRAND_CONFIG_SQL,
    "daily_input_duplicates": DAILY_INPUT_DUPLICATES_SQL,
}

# --- reports over current airings -----------------------------------------

_M0 = "COALESCE(m, 0)"
_ANY = "(is_local OR is_program OR is_satellite OR is_national)"
_NFLAGS = "(is_local::INT + is_program::INT + is_satellite::INT + is_national::INT)"

def _report(body: str, *extra: str) -> str:
    return with_(PRICED_AIRINGS, *extra) + "\n" + body

CATEGORY_OVERLAP_COUNTS_SQL = _report(f"""
SELECT brand_id, is_local, is_program, is_satellite, is_national, count(*) AS airings,
  CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost, CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS impressions
FROM priced GROUP BY 1, 2, 3, 4, 5""")

UNCATEGORIZED_AIRINGS_SQL = _report(f"""
SELECT p.brand_id, p.placement_type, count(*) AS airings, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost,
  CASE WHEN any_value(t.total) <> 0 THEN CAST(SUM({_M0}) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE) END
    AS share
FROM priced p JOIN (SELECT brand_id, SUM({_M0}) AS total FROM priced GROUP BY 1) t USING (brand_id)
WHERE NOT {_ANY}
GROUP BY 1, 2""")

PLACEMENT_TYPE_PROFILE_SQL = _report(f"""
SELECT placement_type, count(*) AS airings, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost,
  count(*) FILTER (WHERE is_satellite) AS satellite_airings,
  count(*) FILTER (WHERE is_national) AS national_airings, count(DISTINCT brand_id) AS brands
FROM priced GROUP BY 1""")

_STANDARDS = ["Cable - National", "Broadcast - National", "Satellite", "Broadcast - Local",
              "Cable - Local", "PI", "Streaming", "VOD", "Cinema", "Syndication"]
_FOLD = (f"regexp_replace(lower(regexp_replace(placement_type, '^{_WS}+|{_WS}+$', '', 'g')),"
         f" '{_WS}*[\\p{{Pd}}\\x{{2212}}]{_WS}*', ' - ', 'g')")

def _flags_for(p: str) -> str:
    sat = f"COALESCE({p} = 'Satellite' AND program_analysis = 0, false)"
    nat = (f"COALESCE(local_cover_up = 0 AND program_analysis = 0 AND COALESCE({p}, '') NOT IN "
           "('Satellite', 'Broadcast - Local', 'Cable - Local', 'PI', 'Streaming', 'VOD', 'Cinema'), false)")
    return sat, nat

PLACEMENT_TEXT_VARIANTS_SQL = _report(f"""
SELECT placement_type, standard, count(*) AS airings, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost,
  CAST(SUM(CASE WHEN is_satellite <> {_flags_for('standard')[0]} OR is_national <> {_flags_for('standard')[1]}
    THEN {_M0} ELSE 0 END) AS DECIMAL(28,2)) AS moved_cost
FROM (SELECT *, s.std AS standard FROM priced
      JOIN (SELECT unnest([{", ".join(f"'{s}'" for s in _STANDARDS)}]) AS std) s
        ON lower(s.std) = {_FOLD}) v
WHERE placement_type <> standard
GROUP BY 1, 2""")

COST_FALLBACK_SHARE_SQL = _report(f"""
SELECT brand_id, date_trunc('month', airing_date)::DATE AS month, count(*) AS airings,
  count(*) FILTER (WHERE airing_cost = 0) AS fallback_airings,
  CAST(SUM(CASE WHEN airing_cost = 0 THEN COALESCE(airing_estimated_value, 0) ELSE 0 END) AS DECIMAL(28,2))
    AS fallback_value,
  count(*) FILTER (WHERE {_M0} = 0) AS true_zero_airings,
  CASE WHEN SUM({_M0}) <> 0 THEN CAST(SUM(CASE WHEN airing_cost = 0 THEN COALESCE(airing_estimated_value, 0)
    ELSE 0 END) AS DOUBLE) / CAST(SUM({_M0}) AS DOUBLE) END AS fallback_share
FROM priced GROUP BY 1, 2""")

NEGATIVE_COST_AIRINGS_SQL = with_(DAILY_COST) + """
SELECT p.airing_id, p.brand_id, p.airing_date, p.network_id, p.airing_cost,
  COALESCE(d.local_cover_up_raw < 0 OR d.program_raw < 0 OR d.satellite_variable_raw < 0
    OR d.national_raw < 0, false) AS negative_day
FROM priced p LEFT JOIN daily_cost d ON d.brand_id = p.brand_id AND d.date = p.airing_date
WHERE p.airing_cost < 0"""

WEEKLY_CATEGORY_ROLLUP_SQL = with_(DAILY_COST) + "\nSELECT brand_id, date_trunc('week', date)::DATE AS week_start, " + ", ".join(
    f"CAST(SUM({c}_raw) AS DECIMAL(28,2)) AS {c}_raw" for c in CATS) + \
    ", CAST(count(*) AS INTEGER) AS active_days FROM daily_cost GROUP BY 1, 2"

MONTHLY_BRAND_MEDIA_MIX_SQL = with_(DAILY_COST, MEDIA_DAYS) + f"""
, tv AS (
  SELECT brand_id, date_trunc('month', date)::DATE AS month,
    SUM(local_cover_up_raw) AS a, SUM(program_raw) AS b, SUM(satellite_variable_raw) AS c, SUM(national_raw) AS d
  FROM daily_cost GROUP BY 1, 2),
mm AS (
  SELECT brand_id, date_trunc('month', date)::DATE AS month,
    {", ".join(f"SUM(COALESCE({ch}_spend, 0)) AS {ch}" for ch in CHANNELS)}
  FROM media_days GROUP BY 1, 2)
SELECT COALESCE(tv.brand_id, mm.brand_id) AS brand_id, COALESCE(tv.month, mm.month) AS month,
  CAST(COALESCE(a, 0) AS DECIMAL(28,2)) AS local_cover_up_cost, CAST(COALESCE(b, 0) AS DECIMAL(28,2)) AS program_cost,
  CAST(COALESCE(c, 0) AS DECIMAL(28,2)) AS satellite_cost, CAST(COALESCE(d, 0) AS DECIMAL(28,2)) AS national_cost,
  {", ".join(f"CAST(COALESCE({ch}, 0) AS DECIMAL(28,2)) AS {ch}_spend" for ch in CHANNELS)}
FROM tv FULL JOIN mm ON tv.brand_id = mm.brand_id AND tv.month = mm.month"""

NETWORK_DAILY_SPEND_SQL = _report(f"""
SELECT p.network_id, p.airing_date AS date, any_value(n.network_name) AS network_name, count(*) AS airings,
  CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost, CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS impressions,
  count(DISTINCT brand_id) AS brands
FROM priced p LEFT JOIN networks n ON n.network_id = p.network_id GROUP BY 1, 2""")

TOP_NETWORKS_BY_BRAND_SQL = _report(f"""
SELECT brand_id, CAST(rank AS INTEGER) AS rank, network_id, cost, airings FROM (
  SELECT brand_id, network_id, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost, count(*) AS airings,
    row_number() OVER (PARTITION BY brand_id ORDER BY SUM({_M0}) DESC, network_id) AS rank
  FROM priced GROUP BY 1, 2) t WHERE rank <= 5""")

_DELAY = """
delays AS (
  SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day,
    CAST(CAST(timezone('UTC', loaded_at) AS DATE) - airing_date AS INTEGER) AS delay
  FROM tv_airings WHERE airing_date IS NOT NULL
)"""

LATE_AIRINGS_REPORT_SQL = with_(_DELAY) + """
SELECT brand_id, date_trunc('month', load_day)::DATE AS load_month, count(*) AS late_records,
  CAST(max(delay) AS INTEGER) AS max_delay_days,
  CAST(SUM(COALESCE(airing_cost, 0)) AS DECIMAL(28,2)) AS late_cost
FROM delays WHERE delay > 14 GROUP BY 1, 2"""

STREAMING_LATE_AIRING_MONITOR_SQL = with_(_DELAY) + """
SELECT brand_id, load_day, count(*) AS records, count(*) FILTER (WHERE delay > 14) AS late_records,
  CAST(max(delay) AS INTEGER) AS max_delay
FROM delays GROUP BY 1, 2"""

AIRINGS_REDELIVERY_REPORT_SQL = """
WITH ids AS (
  SELECT airing_id, count(*) AS n, count(DISTINCT loaded_at) AS loads,
    arg_max_null(brand_id, loaded_at) AS brand_id, arg_max_null(airing_cost, loaded_at) AS cur_cost,
    arg_min_null(airing_cost, loaded_at) AS first_cost
  FROM tv_airings GROUP BY 1 HAVING count(*) >= 2
)
SELECT brand_id, count(*) AS redelivered_ids, count(*) FILTER (WHERE loads >= 2) AS restated_ids,
  CAST(SUM(n - 1) AS BIGINT) AS extra_rows,
  CAST(SUM(CASE WHEN loads >= 2 THEN COALESCE(cur_cost, 0) - COALESCE(first_cost, 0) ELSE 0 END)
    AS DECIMAL(28,2)) AS cost_change
FROM ids GROUP BY 1"""

ORPHAN_BRAND_AIRINGS_SQL = _report(f"""
SELECT brand_id, count(*) AS airings, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost,
  min(airing_date) AS first_date, max(airing_date) AS last_date
FROM priced WHERE brand_id NOT IN (SELECT brand_id FROM brands) GROUP BY 1""")

CPM_BY_PLACEMENT_SQL = _report(f"""
SELECT placement_type, date_trunc('month', airing_date)::DATE AS month,
  CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost, CAST(SUM(impressions) AS BIGINT) AS impressions,
  CASE WHEN SUM(impressions) <> 0 THEN CAST(SUM({_M0}) AS DOUBLE) * 1000 / SUM(impressions) END AS cpm
FROM priced WHERE impressions IS NOT NULL GROUP BY 1, 2""")

AD_LENGTH_DAILY_COUNTS_SQL = _report(f"""
SELECT brand_id, airing_date AS date, ad_length_sec, count(*) AS airings,
  CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost, CAST(SUM(COALESCE(impressions, 0)) AS BIGINT) AS impressions
FROM priced GROUP BY 1, 2, 3""")

DAYPART_MIX_SQL = _report(f"""
SELECT brand_id, month, daypart, airings, cost,
  CASE WHEN SUM(cost) OVER (PARTITION BY brand_id, month) <> 0
    THEN CAST(cost AS DOUBLE) / CAST(SUM(cost) OVER (PARTITION BY brand_id, month) AS DOUBLE) END AS share
FROM (SELECT brand_id, date_trunc('month', airing_date)::DATE AS month, daypart, count(*) AS airings,
        CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost FROM priced GROUP BY 1, 2, 3) t""")

BRAND_SPEND_RECONCILIATION_SQL = _report(f"""
SELECT brand_id, total_cost, categorized_cost, category_sum,
  CAST(category_sum - categorized_cost AS DECIMAL(28,2)) AS double_counted,
  CAST(total_cost - categorized_cost AS DECIMAL(28,2)) AS uncategorized_cost
FROM (SELECT brand_id, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS total_cost,
        CAST(SUM(CASE WHEN {_ANY} THEN {_M0} ELSE 0 END) AS DECIMAL(28,2)) AS categorized_cost,
        CAST(SUM({_M0} * {_NFLAGS}) AS DECIMAL(28,2)) AS category_sum
      FROM priced GROUP BY 1) t""")

SHARE_OF_TV_SPEND_SQL = _report(f"""
SELECT month, brand_id, cost,
  CASE WHEN SUM(cost) OVER (PARTITION BY month) <> 0
    THEN CAST(cost AS DOUBLE) / CAST(SUM(cost) OVER (PARTITION BY month) AS DOUBLE) END AS share,
  CAST(row_number() OVER (PARTITION BY month ORDER BY cost DESC, brand_id) AS INTEGER) AS rank
FROM (SELECT date_trunc('month', airing_date)::DATE AS month, brand_id,
        CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost FROM priced GROUP BY 1, 2) t""")

NETWORK_PLACEMENT_MISMATCH_SQL = _report(f"""
SELECT n.network_id, n.default_placement, count(*) AS airings,
  count(*) FILTER (WHERE p.placement_type IS NULL OR p.placement_type <> n.default_placement) AS mismatched,
  CAST(SUM(CASE WHEN p.placement_type IS NULL OR p.placement_type <> n.default_placement THEN {_M0} ELSE 0 END)
    AS DECIMAL(28,2)) AS mismatched_cost,
  count(*) FILTER (WHERE p.placement_type IS NULL OR p.placement_type <> n.default_placement)
    / count(*) AS mismatch_share
FROM priced p JOIN networks n ON n.network_id = p.network_id GROUP BY 1, 2""")

AIRINGS_WITHOUT_KPI_DAY_SQL = with_(PRICED_AIRINGS, KPI_DAYS) + f"""
SELECT brand_id, airing_date AS date, count(*) AS airings, CAST(SUM({_M0}) AS DECIMAL(28,2)) AS cost
FROM priced p
WHERE NOT EXISTS (SELECT 1 FROM kpi_days k WHERE k.brand_id = p.brand_id AND k.date = p.airing_date)
GROUP BY 1, 2"""

CHANNEL_CPM_MONTHLY_SQL = with_(MEDIA_DAYS, CHANNEL_ACTIVITY) + "\n" + "\nUNION ALL\n".join(f"""
SELECT m.brand_id, '{ch}' AS channel, date_trunc('month', date)::DATE AS month,
  CAST(SUM(COALESCE({ch}_spend, 0)) AS DECIMAL(28,2)) AS spend,
  CAST(SUM(COALESCE({ch}_impressions, 0)) AS BIGINT) AS impressions,
  CASE WHEN SUM(COALESCE({ch}_impressions, 0)) <> 0
    THEN CAST(SUM(COALESCE({ch}_spend, 0)) AS DOUBLE) * 1000 / SUM(COALESCE({ch}_impressions, 0)) END AS cpm
FROM media_days m JOIN activity a ON a.brand_id = m.brand_id AND a.cost_{ch}
GROUP BY 1, 2, 3""" for ch in CHANNELS)

KPI_DATE_FORMAT_PROFILE_SQL = with_(KPI_PARSED) + """
SELECT brand_id, CASE WHEN date IS NULL THEN 'invalid' ELSE fmt END AS style, count(*) AS rows,
  count(*) FILTER (WHERE t <> date_text) AS padded, min(date) AS first_date, max(date) AS last_date
FROM kpi_parsed GROUP BY 1, 2"""

# --- checks over the calendar and feature tables ---------------------------

_SPINE = """
spine AS (
  SELECT k.brand_id, k.date, k.sales,
    CAST(row_number() OVER (PARTITION BY k.brand_id ORDER BY k.date) AS INTEGER) AS day_index
  FROM kpi_days k JOIN starts s ON s.brand_id = k.brand_id AND k.date >= s.start_date
)"""

PRE_START_ROWS_SQL = with_(PRICED_AIRINGS, STARTS) + ", dense AS (" + FEATURES_DENSE_SQL + ")" + f"""
SELECT d.brand_id, d.date, CAST(s.start_date - d.date AS INTEGER) AS days_before_start,
  {" + ".join(f"COALESCE({ch}_raw, 0)" for ch in CHANNELS)} AS active_media, kpi_raw
FROM dense d JOIN starts s USING (brand_id) WHERE day_index = 0"""

FEATURES_LONG_FORMAT_SQL = "WITH dense AS (" + FEATURES_DENSE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT brand_id, date, '{f}' AS feature, {f}_raw AS raw_value, {f}_log AS log_value FROM dense"
    f" WHERE {f}_raw IS NOT NULL" for f in CATS + CHANNELS + ["kpi"])

FEATURE_MOMENTS_SQL = "WITH dense AS (" + FEATURES_DENSE_SQL + ")\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT brand_id, '{c}' AS feature_column, count({c}) AS n, avg({c}) AS mean, var_samp({c}) AS variance"
    f" FROM dense GROUP BY 1" for c in [f"{x}_{k}" for k in ("raw", "log") for x in CATS + CHANNELS + ["kpi"]]) \
    + "\n) t WHERE n > 0"

KPI_CATEGORY_CORRELATION_SQL = "WITH dense AS (" + FEATURES_DENSE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT brand_id, '{f}' AS feature, count(*) AS n,
  CASE WHEN count(*) >= 3 AND var_samp({f}_log) > 0 AND var_samp(kpi_log) > 0 THEN corr({f}_log, kpi_log) END
    AS pearson
FROM dense WHERE day_index >= 1 AND {f}_raw IS NOT NULL GROUP BY 1""" for f in CATS + CHANNELS)

FEATURES_QUALITY_CHECKS_SQL = "WITH dense AS (" + FEATURES_DENSE_SQL + "), q AS (\n" + f"""
SELECT brand_id, count(*) AS rows, count(*) FILTER (WHERE day_index = 0) AS pre_start_rows,
  count(*) - count(DISTINCT date) AS duplicate_dates,
  count(*) FILTER (WHERE {" + ".join(WEEKDAY_NAMES)} > 1) AS multi_weekday_rows,
  count(NULLIF(day_index, 0)) = 0 OR (count(DISTINCT NULLIF(day_index, 0)) = count(NULLIF(day_index, 0))
    AND min(NULLIF(day_index, 0)) = 1 AND max(NULLIF(day_index, 0)) = count(NULLIF(day_index, 0))) AS index_ok,
  CAST({" + ".join(f"(count(*) - count({c}_raw))" for c in CATS + ["kpi"])} +
    {" + ".join(f"(CASE WHEN count({ch}_raw) > 0 THEN count(*) - count({ch}_raw) ELSE 0 END)" for ch in CHANNELS)}
    AS BIGINT) AS null_raws
FROM dense GROUP BY 1)
SELECT *, duplicate_dates = 0 AND multi_weekday_rows = 0 AND index_ok AND null_raws = 0 AS ok FROM q"""

FEATURES_VARIANT_DIFF_SQL = ("WITH a AS (" + FEATURES_DENSE_SQL + "), b AS (" + FEATURES_SPARSE_SQL
                             + "), j AS (SELECT COALESCE(a.brand_id, b.brand_id) AS brand_id, a.date IS NOT NULL AS in_a,"
                             " b.date IS NOT NULL AS in_b, " + ", ".join(
                                 f"a.{r} AS a_{r}, b.{r} AS b_{r}" for r in [f"{x}_raw" for x in CATS + CHANNELS + ["kpi"]])
                             + " FROM a FULL JOIN b ON a.brand_id = b.brand_id AND a.date = b.date)\n"
                             + "\nUNION ALL\n".join(
                                 f"""SELECT brand_id, '{r}' AS feature_column,
  count(*) FILTER (WHERE in_a AND NOT in_b) AS a_only_days, count(*) FILTER (WHERE in_b AND NOT in_a) AS b_only_days,
  count(*) FILTER (WHERE in_a AND in_b AND COALESCE(a_{r}, 0) <> COALESCE(b_{r}, 0)) AS differing_days
FROM j GROUP BY 1""" for r in [f"{x}_raw" for x in CATS + CHANNELS + ["kpi"]]))

BRAND_DATA_COVERAGE_SQL = with_(PRICED_AIRINGS, STARTS, KPI_DAYS, MEDIA_DAYS, _SPINE) + """
SELECT b.brand_id, b.brand_name, a.first_airing, a.last_airing, COALESCE(a.airings, 0) AS airings,
  k.kpi_first, k.kpi_last, COALESCE(k.kpi_days, 0) AS kpi_days, COALESCE(m.media_days, 0) AS media_days,
  COALESCE(s.spine_days, 0) AS spine_days, COALESCE(s.spine_days, 0) >= 1 AS modelable
FROM brands b
LEFT JOIN (SELECT brand_id, min(airing_date) AS first_airing, max(airing_date) AS last_airing, count(*) AS airings
           FROM priced GROUP BY 1) a USING (brand_id)
LEFT JOIN (SELECT brand_id, min(date) AS kpi_first, max(date) AS kpi_last, count(*) AS kpi_days
           FROM kpi_days GROUP BY 1) k USING (brand_id)
LEFT JOIN (SELECT brand_id, count(*) AS media_days FROM media_days GROUP BY 1) m USING (brand_id)
LEFT JOIN (SELECT brand_id, count(*) AS spine_days FROM spine GROUP BY 1) s USING (brand_id)"""

KPI_GAP_DAYS_SQL = with_(PRICED_AIRINGS, STARTS, KPI_DAYS, _SPINE) + """
SELECT c.brand_id, c.date,
  EXISTS (SELECT 1 FROM priced p WHERE p.brand_id = c.brand_id AND p.airing_date = c.date) AS had_airing
FROM (SELECT brand_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM spine GROUP BY 1) c
WHERE NOT EXISTS (SELECT 1 FROM kpi_days k WHERE k.brand_id = c.brand_id AND k.date = c.date)"""

MEDIA_OUTSIDE_SPINE_SQL = with_(PRICED_AIRINGS, STARTS, KPI_DAYS, _SPINE, MEDIA_DAYS, CHANNEL_ACTIVITY) + "\n" + \
    "\nUNION ALL\n".join(f"""
SELECT m.brand_id, '{ch}' AS channel, count(*) FILTER (WHERE s.date IS NULL) AS outside_days,
  CAST(SUM(CASE WHEN s.date IS NULL THEN COALESCE({ch}_spend, 0) ELSE 0 END) AS DECIMAL(28,2)) AS outside_spend,
  CAST(SUM(COALESCE({ch}_spend, 0)) AS DECIMAL(28,2)) AS total_spend,
  COALESCE(any_value(a.cost_{ch}), false)
    AND SUM(CASE WHEN s.date IS NOT NULL THEN COALESCE({ch}_spend, 0) ELSE 0 END) = 0 AS gate_only_outside
FROM media_days m LEFT JOIN spine s ON s.brand_id = m.brand_id AND s.date = m.date
LEFT JOIN activity a ON a.brand_id = m.brand_id
GROUP BY 1""" for ch in CHANNELS)

KPI_WEEKDAY_PROFILE_SQL = with_(PRICED_AIRINGS, STARTS, KPI_DAYS, _SPINE) + """
SELECT brand_id, weekday, days, mean_sales,
  CASE WHEN bm <> 0 THEN mean_sales / bm END AS weekday_index
FROM (SELECT brand_id, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS days,
        avg(CAST(sales AS DOUBLE)) AS mean_sales,
        SUM(SUM(CAST(sales AS DOUBLE))) OVER (PARTITION BY brand_id)
          / SUM(count(sales)) OVER (PARTITION BY brand_id) AS bm
      FROM spine GROUP BY 1, 2) t"""

SQL_BY_QUERY.update({
    "category_overlap_counts": CATEGORY_OVERLAP_COUNTS_SQL,
    "uncategorized_airings": UNCATEGORIZED_AIRINGS_SQL,
    "placement_type_profile": PLACEMENT_TYPE_PROFILE_SQL,
    "placement_text_variants": PLACEMENT_TEXT_VARIANTS_SQL,
    "cost_fallback_share": COST_FALLBACK_SHARE_SQL,
    "negative_cost_airings": NEGATIVE_COST_AIRINGS_SQL,
    "weekly_category_rollup": WEEKLY_CATEGORY_ROLLUP_SQL,
    "monthly_brand_media_mix": MONTHLY_BRAND_MEDIA_MIX_SQL,
    "network_daily_spend": NETWORK_DAILY_SPEND_SQL,
    "top_networks_by_brand": TOP_NETWORKS_BY_BRAND_SQL,
    "late_airings_report": LATE_AIRINGS_REPORT_SQL,
    "airings_redelivery_report": AIRINGS_REDELIVERY_REPORT_SQL,
    "orphan_brand_airings": ORPHAN_BRAND_AIRINGS_SQL,
    "cpm_by_placement": CPM_BY_PLACEMENT_SQL,
    "ad_length_daily_counts": AD_LENGTH_DAILY_COUNTS_SQL,
    "daypart_mix": DAYPART_MIX_SQL,
    "brand_spend_reconciliation": BRAND_SPEND_RECONCILIATION_SQL,
    "share_of_tv_spend": SHARE_OF_TV_SPEND_SQL,
    "network_placement_mismatch": NETWORK_PLACEMENT_MISMATCH_SQL,
    "airings_without_kpi_day": AIRINGS_WITHOUT_KPI_DAY_SQL,
    "channel_cpm_monthly": CHANNEL_CPM_MONTHLY_SQL,
    "kpi_date_format_profile": KPI_DATE_FORMAT_PROFILE_SQL,
    "pre_start_rows": PRE_START_ROWS_SQL,
    "features_long_format": FEATURES_LONG_FORMAT_SQL,
    "feature_moments": FEATURE_MOMENTS_SQL,
    "kpi_category_correlation": KPI_CATEGORY_CORRELATION_SQL,
    "features_quality_checks": FEATURES_QUALITY_CHECKS_SQL,
    "features_variant_diff": FEATURES_VARIANT_DIFF_SQL,
    "brand_data_coverage": BRAND_DATA_COVERAGE_SQL,
    "kpi_gap_days": KPI_GAP_DAYS_SQL,
    "media_outside_spine": MEDIA_OUTSIDE_SPINE_SQL,
    "kpi_weekday_profile": KPI_WEEKDAY_PROFILE_SQL,
})

# --- jobs that write tables ---------------------------------------------------

AIRINGS_INGEST_SQL = """
SELECT *, airing_date IS NOT NULL AND NOT (airing_cost IS NULL AND airing_estimated_value IS NULL
    AND impressions IS NULL) AS is_valid,
  CASE WHEN airing_date IS NULL THEN 'no_date'
       WHEN airing_cost IS NULL AND airing_estimated_value IS NULL AND impressions IS NULL THEN 'no_measure'
  END AS reason
FROM tv_airings"""

FEATURES_SINGLE_BRAND_SQL = with_(PRICED_AIRINGS) + ", dense AS (" + FEATURES_DENSE_SQL + """)
SELECT * FROM dense WHERE brand_id = (
  SELECT brand_id FROM priced GROUP BY 1 ORDER BY count(*) DESC, brand_id LIMIT 1)"""

FEATURES_CSV_EXPORT_SQL = "WITH dense AS (" + FEATURES_DENSE_SQL + ")" + f"""
SELECT brand_id, count(*) AS data_rows,
  CAST(19 + 2 * ({" + ".join(f"(count({ch}_raw) > 0)::INT" for ch in CHANNELS)}) AS INTEGER) AS columns
FROM dense GROUP BY 1"""

SQL_BY_QUERY.update({
    "airings_ingest": AIRINGS_INGEST_SQL,
    "kpi_ingest": KPI_INGEST_SQL,
    "media_ingest": MEDIA_INGEST_SQL,
    "features_table_upsert": FEATURES_DENSE_SQL,
    "features_single_brand": FEATURES_SINGLE_BRAND_SQL,
    "features_csv_export": FEATURES_CSV_EXPORT_SQL,
    "features_incremental_restart": FEATURES_DENSE_SQL,
})

# --- profiles that are exact at these sizes -----------------------------------

APPROX_DISTINCT_PROGRAMS_SQL = with_(PRICED_AIRINGS) + """
SELECT brand_id, date_trunc('month', airing_date)::DATE AS month, count(*) AS airings,
  count(DISTINCT program_title) AS programs
FROM priced GROUP BY 1, 2"""

APPROX_TOP_PROGRAMS_SQL = with_(PRICED_AIRINGS) + """
SELECT month, CAST(rank AS INTEGER) AS rank, program_title, airings FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY airings DESC, program_title) AS rank
  FROM (SELECT date_trunc('month', airing_date)::DATE AS month, program_title, count(*) AS airings
        FROM priced WHERE program_title IS NOT NULL GROUP BY 1, 2) c) t
WHERE rank <= 20"""

SQL_BY_QUERY.update({
    "approx_distinct_programs": APPROX_DISTINCT_PROGRAMS_SQL,
    "approx_top_programs": APPROX_TOP_PROGRAMS_SQL,
})

# --- category cuts and load history --------------------------------------------

_LENGTHS = {"15": "ad_length_sec = 15", "30": "ad_length_sec = 30", "60": "ad_length_sec = 60",
            "other": "(ad_length_sec IS NULL OR ad_length_sec NOT IN (15, 30, 60))"}
_LENGTH_COLS = [f"{cat}_{length}" for cat, _ in CATEGORIES for length in _LENGTHS]
_OTHER_COLS = ["vod", "ott", "hulu", "other_tv", "kpi"]
_DAY_COLS = "day_index, monday, tuesday, wednesday, thursday, friday, saturday"


def _ln(value: str) -> str:
    return f"CASE WHEN {value} + 0.0001 > 0 THEN ln({value} + 0.0001) END"


AD_LENGTH_FEATURES_SQL = with_(PRICED_AIRINGS) + ", dense AS (" + FEATURES_DENSE_SQL + "), cut AS (\n" + \
    "SELECT brand_id, airing_date AS date, " + ", ".join(
        f"SUM(CASE WHEN {flag} AND {test} THEN COALESCE(m, 0) ELSE 0 END)::DOUBLE AS {cat}_{length}"
        for cat, flag in CATEGORIES for length, test in _LENGTHS.items()) + "\nFROM priced GROUP BY 1, 2)\n" + \
    f"SELECT brand_id, date, {_DAY_COLS}, " + ", ".join(
        [f"COALESCE({c}, 0) AS {c}_raw" for c in _LENGTH_COLS] + [f"{c}_raw" for c in _OTHER_COLS]
        + [_ln(f"COALESCE({c}, 0)") + f" AS {c}_log" for c in _LENGTH_COLS]
        + [f"{c}_log" for c in _OTHER_COLS]) + "\nFROM dense LEFT JOIN cut USING (brand_id, date)"

DAYPART_FEATURES_SQL = with_(PRICED_AIRINGS) + ", dense AS (" + FEATURES_DENSE_SQL + "), cut AS (\n" + \
    "SELECT brand_id, airing_date AS date, daypart, " + ", ".join(
        f"SUM(CASE WHEN {flag} THEN COALESCE(m, 0) ELSE 0 END)::DOUBLE AS {cat}_part"
        for cat, flag in CATEGORIES) + """
FROM priced GROUP BY 1, 2, 3),
parts AS (SELECT DISTINCT brand_id, daypart FROM priced)
""" + f"SELECT d.brand_id, d.date, p.daypart, {_DAY_COLS}, " + ", ".join(
        [f"COALESCE({cat}_part, 0) AS {cat}_raw" for cat, _ in CATEGORIES] + [f"d.{c}_raw" for c in _OTHER_COLS]
        + [_ln(f"COALESCE({cat}_part, 0)") + f" AS {cat}_log" for cat, _ in CATEGORIES]
        + [f"d.{c}_log" for c in _OTHER_COLS]) + """
FROM dense d JOIN parts p ON d.brand_id = p.brand_id
LEFT JOIN cut c ON c.brand_id = d.brand_id AND c.date = d.date AND c.daypart IS NOT DISTINCT FROM p.daypart"""

# Picks every airing's version anew for each month end.
TV_SPEND_COMPLETENESS_SQL = """
WITH ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)),
                                INTERVAL 1 MONTH))::DATE AS as_of_month FROM tv_airings
),
state AS (
  SELECT as_of_month, airing_id, arg_max(brand_id, loaded_at) AS brand_id,
    arg_max(struct_pack(d := airing_date), loaded_at).d AS airing_date,
    arg_max(struct_pack(c := CASE WHEN airing_cost = 0 THEN airing_estimated_value ELSE airing_cost END),
            loaded_at).c AS cost
  FROM ends JOIN tv_airings ON loaded_at < as_of_month + INTERVAL 1 MONTH GROUP BY 1, 2
),
counted AS (
  SELECT brand_id, date_trunc('month', airing_date)::DATE AS month, as_of_month, count(*) AS known_airings,
    SUM(COALESCE(cost, 0)) AS known_cost
  FROM state WHERE airing_date IS NOT NULL GROUP BY 1, 2, 3
),
filled AS (
  SELECT f.brand_id, f.month, e.as_of_month, COALESCE(known_airings, 0) AS known_airings,
    CAST(COALESCE(known_cost, 0) AS DECIMAL(28,2)) AS known_cost
  FROM (SELECT brand_id, month, min(as_of_month) AS first FROM counted GROUP BY 1, 2) f
  JOIN ends e ON e.as_of_month >= f.first
  LEFT JOIN counted c ON c.brand_id = f.brand_id AND c.month = f.month AND c.as_of_month = e.as_of_month
)
SELECT *, known_cost::DOUBLE / NULLIF(last_value(known_cost) OVER (
    PARTITION BY brand_id, month ORDER BY as_of_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)::DOUBLE AS completeness
FROM filled"""

SQL_BY_QUERY.update({
    "ad_length_features": AD_LENGTH_FEATURES_SQL,
    "daypart_features": DAYPART_FEATURES_SQL,
    "tv_spend_completeness": TV_SPEND_COMPLETENESS_SQL,
})
