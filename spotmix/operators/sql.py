"""Reference SQL (DuckDB dialect) for the operator-level jobs.

Each constant states what one job returns, written independently of the Spark
plan, over views named after the input tables. Tests run both and compare.
The shared ``WITH`` fragments below define current airings, category flags,
clean KPI days and clean media days once.
"""

from __future__ import annotations

from spotmix.functions import CATEGORIES, CHANNELS, KPI_COLUMNS

# Outer white space, Unicode separators included (RE2 syntax).
_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"

CURRENT_AIRINGS = """
current_airings AS (
  SELECT *, count(*) OVER (PARTITION BY airing_id) AS versions
  FROM tv_airings
  QUALIFY row_number() OVER (PARTITION BY airing_id ORDER BY loaded_at DESC) = 1
)"""

PRICED_AIRINGS = CURRENT_AIRINGS + """,
priced AS (
  SELECT *,
    CASE WHEN airing_cost = 0 THEN airing_estimated_value ELSE airing_cost END AS m,
    COALESCE(local_cover_up <> 0, false) AS is_local,
    COALESCE(program_analysis <> 0, false) AS is_program,
    COALESCE(placement_type = 'Satellite' AND program_analysis = 0, false) AS is_satellite,
    COALESCE(local_cover_up = 0 AND program_analysis = 0 AND COALESCE(placement_type, '')
      NOT IN ('Satellite', 'Broadcast - Local', 'Cable - Local', 'PI', 'Streaming', 'VOD',
              'Cinema'), false) AS is_national
  FROM current_airings WHERE airing_date IS NOT NULL
)"""


def _daily(name: str, value: str, out_type: str) -> str:
    sums = ",\n    ".join(
        f"CAST(SUM(CASE WHEN {flag} THEN COALESCE({value}, 0) ELSE 0 END) AS {out_type}) AS {cat}_raw"
        for cat, flag in CATEGORIES
    )
    return f""",
{name} AS (
  SELECT brand_id, airing_date AS date,
    {sums}
  FROM priced GROUP BY 1, 2
)"""


DAILY_COST = PRICED_AIRINGS + _daily("daily_cost", "m", "DECIMAL(28,2)")
DAILY_IMPRESSIONS = PRICED_AIRINGS + _daily("daily_impressions", "impressions", "BIGINT")
DAILY_BOTH = DAILY_COST + _daily("daily_impressions", "impressions", "BIGINT")


def _ymd(sep: str, y: int, m: int, d: int) -> str:
    part = "CAST(split_part(t, '{sep}', {i}) AS INTEGER)"
    return "TRY_CAST(printf('%04d-%02d-%02d', {}, {}, {}) AS DATE)".format(
        *[part.format(sep=sep, i=i) for i in (y, m, d)])


KPI_PARSED = f"""
kpi_trim AS (
  SELECT *, regexp_replace(date_text, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM kpi_daily
),
kpi_styled AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN 'yyyy-M-d'
         WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'M/d/yyyy'
         WHEN regexp_full_match(t, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN 'yyyy/M/d'
    END AS fmt
  FROM kpi_trim
),
kpi_dated AS (
  SELECT *,
    CASE fmt WHEN 'yyyy-M-d' THEN {_ymd('-', 1, 2, 3)}
             WHEN 'M/d/yyyy' THEN {_ymd('/', 3, 1, 2)}
             WHEN 'yyyy/M/d' THEN {_ymd('/', 1, 2, 3)} END AS d0
  FROM kpi_styled
),
kpi_parsed AS (
  SELECT brand_id, date_text, CASE WHEN year(d0) >= 1 THEN d0 END AS date,
    {", ".join(KPI_COLUMNS)}, fmt, t
  FROM kpi_dated
)"""


def _tuple_text(cols: list[str]) -> str:
    return " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '~')" for c in cols)


KPI_DAYS = KPI_PARSED + f""",
kpi_days AS (
  SELECT brand_id, date, {", ".join(f"any_value({c}) AS {c}" for c in KPI_COLUMNS)},
    count(*) AS copies
  FROM kpi_parsed WHERE date IS NOT NULL GROUP BY 1, 2
  HAVING count(DISTINCT {_tuple_text(KPI_COLUMNS)}) = 1
)"""

MEDIA_COLUMNS = [f"{ch}_{kind}" for ch in CHANNELS for kind in ("spend", "impressions")]

MEDIA_DAYS = f"""
media_days AS (
  SELECT brand_id, date, {", ".join(f"any_value({c}) AS {c}" for c in MEDIA_COLUMNS)},
    count(*) AS copies
  FROM media_daily GROUP BY 1, 2
  HAVING count(DISTINCT {_tuple_text(MEDIA_COLUMNS)}) = 1
)"""

CHANNEL_ACTIVITY = f"""
activity AS (
  SELECT brand_id,
    {", ".join(f"COALESCE(SUM({ch}_spend) > 0, false) AS cost_{ch}" for ch in CHANNELS)},
    {", ".join(f"COALESCE(SUM({ch}_impressions) > 0, false) AS impressions_{ch}" for ch in CHANNELS)}
  FROM media_daily GROUP BY 1
)"""


def with_(*fragments: str) -> str:
    """Join CTE fragments into one WITH clause."""
    return "WITH " + ",\n".join(f.strip().lstrip(",").strip() for f in fragments)


# --- operator-level queries ------------------------------------------------

AIRINGS_CURRENT_SQL = with_(CURRENT_AIRINGS) + "\nSELECT * FROM current_airings"

EFFECTIVE_COST_SQL = with_(PRICED_AIRINGS) + """
SELECT airing_id, brand_id, airing_date, airing_cost, airing_estimated_value,
  CAST(m AS DECIMAL(18,2)) AS effective_cost, COALESCE(airing_cost = 0, false) AS used_estimate
FROM priced"""

AIRING_CATEGORIES_SQL = with_(PRICED_AIRINGS) + """
SELECT airing_id, brand_id, airing_date, is_local, is_program, is_satellite, is_national
FROM priced"""

DAILY_CATEGORY_COST_SQL = with_(DAILY_COST) + "\nSELECT * FROM daily_cost"

DAILY_CATEGORY_IMPRESSIONS_SQL = with_(DAILY_IMPRESSIONS) + "\nSELECT * FROM daily_impressions"

EARLIEST_AIRING_DATE_SQL = with_(PRICED_AIRINGS) + """
SELECT brand_id, min(airing_date) AS start_date, count(*) AS airings FROM priced GROUP BY 1"""

FIRST_LISTED_AIRING_DATE_SQL = with_(PRICED_AIRINGS) + """
SELECT brand_id, arg_min(airing_id, (loaded_at, airing_id)) AS first_airing_id,
  arg_min(airing_date, (loaded_at, airing_id)) AS start_date
FROM priced GROUP BY 1"""

PARSE_KPI_DATES_SQL = with_(KPI_PARSED) + f"""
SELECT brand_id, date_text, date, date IS NOT NULL AS parsed, {", ".join(KPI_COLUMNS)}
FROM kpi_parsed"""

KPI_DAYS_SQL = with_(KPI_DAYS) + "\nSELECT * FROM kpi_days"

MEDIA_DAYS_SQL = with_(MEDIA_DAYS) + "\nSELECT * FROM media_days"

CHANNEL_TOTALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT brand_id, '{ch}' AS channel, CAST(SUM({ch}_spend) AS DECIMAL(28,2)) AS total_spend,
  CAST(SUM({ch}_impressions) AS BIGINT) AS total_impressions FROM media_daily GROUP BY 1"""
    for ch in CHANNELS)

ACTIVE_CHANNELS_SQL = f"""
SELECT brand_id, channel, 'cost' AS measure, COALESCE(total_spend > 0, false) AS is_active
FROM ({CHANNEL_TOTALS_SQL}) t"""

SELECT_KPI_SQL = with_(KPI_DAYS) + """
SELECT brand_id, date, CAST(sales AS DOUBLE) AS kpi_raw FROM kpi_days"""

STARTS = """
starts AS (SELECT brand_id, min(airing_date) AS start_date FROM priced GROUP BY 1)"""

FIRST_STARTS = """
first_starts AS (
  SELECT brand_id, arg_min(airing_date, (loaded_at, airing_id)) AS start_date
  FROM priced GROUP BY 1
)"""

DATE_SPINE = """
spine AS (
  SELECT k.brand_id, k.date,
    CAST(row_number() OVER (PARTITION BY k.brand_id ORDER BY k.date) AS INTEGER) AS day_index
  FROM kpi_days k JOIN starts s ON s.brand_id = k.brand_id AND k.date >= s.start_date
)"""

DATE_SPINE_SQL = with_(PRICED_AIRINGS, STARTS, KPI_DAYS, DATE_SPINE) + "\nSELECT * FROM spine"

DATE_SPINE_FIRST_LISTED_SQL = with_(
    PRICED_AIRINGS, FIRST_STARTS, KPI_DAYS,
    DATE_SPINE.replace("JOIN starts s", "JOIN first_starts s")) + "\nSELECT * FROM spine"

WEEKDAY_SQL = ", ".join(
    f"CASE WHEN isodow(date) = {i + 1} THEN 1 ELSE 0 END AS {d}"
    for i, d in enumerate(["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]))

WEEKDAY_INDICATORS_SQL = with_(PRICED_AIRINGS, STARTS, KPI_DAYS, DATE_SPINE) + f"""
SELECT brand_id, date, {WEEKDAY_SQL} FROM spine"""

LOG_OFFSET_SQL = with_(DAILY_COST) + "\nSELECT brand_id, date, " + ", ".join(
    f"CASE WHEN CAST({c}_raw AS DOUBLE) + 0.0001 > 0 THEN ln(CAST({c}_raw AS DOUBLE) + 0.0001) END"
    f" AS {c}_log" for c, _ in CATEGORIES) + "\nFROM daily_cost"
