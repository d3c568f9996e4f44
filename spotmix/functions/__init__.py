"""Column expressions shared by the operators: pricing, categories, dates, logs."""

from spotmix.functions.columns import (
    CATEGORIES,
    CHANNELS,
    KPI_COLUMNS,
    LOCAL_PLACEMENTS_EXCLUDED_FROM_NATIONAL,
    STANDARD_PLACEMENTS,
    WEEKDAYS,
    category_flags,
    day_style,
    effective_cost,
    fold_placement,
    is_local,
    is_national,
    is_program,
    is_satellite,
    log_offset,
    log_zero,
    normalize_kpi_name,
    normalize_kpi_name_col,
    parse_day_text,
    trim_unicode,
    weekday_flags,
)

__all__ = [
    "CATEGORIES",
    "CHANNELS",
    "KPI_COLUMNS",
    "LOCAL_PLACEMENTS_EXCLUDED_FROM_NATIONAL",
    "STANDARD_PLACEMENTS",
    "WEEKDAYS",
    "category_flags",
    "day_style",
    "effective_cost",
    "fold_placement",
    "is_local",
    "is_national",
    "is_program",
    "is_satellite",
    "log_offset",
    "log_zero",
    "normalize_kpi_name",
    "normalize_kpi_name_col",
    "parse_day_text",
    "trim_unicode",
    "weekday_flags",
]
