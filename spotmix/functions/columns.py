"""Built-in Spark column expressions for the media-mix rules.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four TV categories, in output order: (output prefix, flag column name).
CATEGORIES = [
    ("local_cover_up", "is_local"),
    ("program", "is_program"),
    ("satellite_variable", "is_satellite"),
    ("national", "is_national"),
]

# Media channels, in output order.
CHANNELS = ["vod", "ott", "hulu", "other_tv"]

# KPI columns a model may use as its dependent variable.
KPI_COLUMNS = ["sales", "order_count", "site_visits", "new_accounts"]

# Weekday indicator columns; Sunday is the all-zero baseline.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]

# Placement types that keep an unflagged airing out of the national category.
LOCAL_PLACEMENTS_EXCLUDED_FROM_NATIONAL = [
    "Satellite",
    "Broadcast - Local",
    "Cable - Local",
    "PI",
    "Streaming",
    "VOD",
    "Cinema",
]

# The ten standard placement type values.
STANDARD_PLACEMENTS = [
    "Cable - National",
    "Broadcast - National",
    "Satellite",
    "Broadcast - Local",
    "Cable - Local",
    "PI",
    "Streaming",
    "VOD",
    "Cinema",
    "Syndication",
]

# White space removed around text values: Unicode separators (no-break space
# included), ASCII white space, the information separators and NEL.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+$"

# The three accepted day formats, as anchored patterns with ASCII digits.
_DAY_FORMATS = [
    ("yyyy-M-d", r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    ("M/d/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (3, 1, 2)),
    ("yyyy/M/d", r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$", (1, 2, 3)),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(c: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + c.replace("`", "``") + "`"


def sql_text(s: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Each rule below is written once as SQL text and turned into a Column with
# one call, so building a plan costs one JVM round trip per expression.

def effective_cost_sql(cost: str = "airing_cost", estimate: str = "airing_estimated_value") -> str:
    return f"CASE WHEN {sql_name(cost)} = 0 THEN {sql_name(estimate)} ELSE {sql_name(cost)} END"


def effective_cost(cost: str = "airing_cost", estimate: str = "airing_estimated_value") -> Column:
    """The estimate when the cost is exactly 0, otherwise the cost (null and
    negative costs are kept as they are)."""
    return F.expr(effective_cost_sql(cost, estimate))


def category_flags_sql(placement: str = "placement_type", local: str = "local_cover_up",
                       program: str = "program_analysis") -> dict[str, str]:
    """SQL text of the four flags: local and program are a non-null, non-zero
    flag; satellite is placement 'Satellite' with program 0; national is both
    flags 0 and a placement (null read as empty) outside the excluded list.
    Text is compared exactly; a null flag makes the tests that read it false."""
    p, lo, pr = sql_name(placement), sql_name(local), sql_name(program)
    excluded = ", ".join(sql_text(x) for x in LOCAL_PLACEMENTS_EXCLUDED_FROM_NATIONAL)
    return {
        "is_local": f"COALESCE({lo} <> 0, false)",
        "is_program": f"COALESCE({pr} <> 0, false)",
        "is_satellite": f"COALESCE({p} = 'Satellite' AND {pr} = 0, false)",
        "is_national": f"COALESCE({lo} = 0 AND {pr} = 0 AND COALESCE({p}, '') NOT IN ({excluded}), false)",
    }


def category_flags(placement: str = "placement_type") -> dict[str, Column]:
    """The four category flags of an airing, keyed by flag column name."""
    return {k: F.expr(v) for k, v in category_flags_sql(placement).items()}


def is_local(local: str = "local_cover_up") -> Column:
    return F.expr(category_flags_sql(local=local)["is_local"])


def is_program(program: str = "program_analysis") -> Column:
    return F.expr(category_flags_sql(program=program)["is_program"])


def is_satellite(placement: str = "placement_type", program: str = "program_analysis") -> Column:
    return F.expr(category_flags_sql(placement, program=program)["is_satellite"])


def is_national(placement: str = "placement_type", local: str = "local_cover_up",
                program: str = "program_analysis") -> Column:
    return F.expr(category_flags_sql(placement, local, program)["is_national"])


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, {sql_text(_OUTER_WS)}, '')"


def trim_unicode(c: str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.expr(trim_sql(sql_name(c)))


def day_style_sql(text: str) -> str:
    t = trim_sql(sql_name(text))
    cases = " ".join(f"WHEN {t} RLIKE {sql_text(pattern)} THEN {sql_text(name)}"
                     for name, pattern, _ in _DAY_FORMATS)
    return f"CASE {cases} END"


def day_style(text: str) -> Column:
    """Which of the three day formats the trimmed text fits, or null."""
    return F.expr(day_style_sql(text))


def parse_day_sql(text: str) -> str:
    t = trim_sql(sql_name(text))
    cases = []
    for _, pattern, (yi, mi, di) in _DAY_FORMATS:
        y, m, d = (f"CAST(regexp_extract({t}, {sql_text(pattern)}, {i}) AS INT)" for i in (yi, mi, di))
        iso = f"CASE WHEN {y} >= 1 THEN format_string('%04d-%02d-%02d', {y}, {m}, {d}) END"
        cases.append(f"WHEN {t} RLIKE {sql_text(pattern)} THEN {iso}")
    return f"try_to_date(CASE {' '.join(cases)} END, 'yyyy-MM-dd')"


def parse_day_text(text: str) -> Column:
    """Parse a day written as yyyy-M-d, M/d/yyyy or yyyy/M/d after trimming.

    Text that fits no format, or names no real calendar day, gives null.
    """
    return F.expr(parse_day_sql(text))


def weekday_flags(date: str = "date") -> dict[str, Column]:
    """Monday..Saturday 0/1 indicators (ISO weekdays); Sunday is all zero."""
    d = sql_name(date)
    return {name: F.expr(f"CAST(weekday({d}) = {i} AS INT)") for i, name in enumerate(WEEKDAYS)}


def log_offset_sql(x: str, eps: float = 1e-4) -> str:
    v = f"(CAST({sql_name(x)} AS DOUBLE) + {eps!r}D)"
    return f"CASE WHEN {v} > 0 THEN ln({v}) END"


def log_offset(x: str, eps: float = 1e-4) -> Column:
    """ln(x + eps); null when x is null or x + eps is not positive."""
    return F.expr(log_offset_sql(x, eps))


def log_zero_sql(x: str) -> str:
    v = f"CAST({sql_name(x)} AS DOUBLE)"
    return f"CASE WHEN {v} = 0 THEN 0.0D WHEN {v} > 0 THEN ln({v}) END"


def log_zero(x: str) -> Column:
    """0 for 0, ln(x) for positive x, null for null or negative x."""
    return F.expr(log_zero_sql(x))


def normalize_kpi_name(name: str) -> str:
    """Outer white space removed, lower case, inner space runs made '_'."""
    return re.sub(r"\s+", "_", name.strip().lower())


def normalize_kpi_name_sql(c: str) -> str:
    return f"regexp_replace(lower({trim_sql(c)}), {sql_text(_WS + '+')}, '_')"


def normalize_kpi_name_col(c: str | Column) -> Column:
    """Column form of :func:`normalize_kpi_name`."""
    if isinstance(c, str):
        return F.expr(normalize_kpi_name_sql(sql_name(c)))
    return F.regexp_replace(F.lower(F.regexp_replace(c, _OUTER_WS, "")), rf"{_WS}+", "_")


def fold_placement_sql(c: str) -> str:
    dash = r"[\p{Pd}\x{2212}]"
    return f"regexp_replace(lower({trim_sql(sql_name(c))}), {sql_text(_WS + '*' + dash + _WS + '*')}, ' - ')"


def fold_placement(c: str) -> Column:
    """Trimmed, lower-cased, every dash with its surrounding spaces made ' - '."""
    return F.expr(fold_placement_sql(c))
