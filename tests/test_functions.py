"""Column functions on edge values, checked against plain Python rules."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotmix.functions import (
    category_flags,
    day_style,
    effective_cost,
    fold_placement,
    log_offset,
    log_zero,
    normalize_kpi_name,
    normalize_kpi_name_col,
    parse_day_text,
    weekday_flags,
)

DATE_CASES = [
    ("2024-02-29", dt.date(2024, 2, 29), "yyyy-M-d"),
    ("2024-2-9", dt.date(2024, 2, 9), "yyyy-M-d"),
    ("2/9/2024", dt.date(2024, 2, 9), "M/d/yyyy"),
    ("12/31/2023", dt.date(2023, 12, 31), "M/d/yyyy"),
    ("2024/12/1", dt.date(2024, 12, 1), "yyyy/M/d"),
    ("  2024-01-05 ", dt.date(2024, 1, 5), "yyyy-M-d"),
    (" 1/5/2024　", dt.date(2024, 1, 5), "M/d/yyyy"),
    ("2024-02-30", None, "yyyy-M-d"),
    ("2023-02-29", None, "yyyy-M-d"),
    ("13/1/2024", None, "M/d/yyyy"),
    ("TBD", None, None),
    ("", None, None),
    ("Total", None, None),
    ("2024-001-05", None, None),
    ("24-1-5", None, None),
    ("2024.01.05", None, None),
    ("0000-01-01", None, "yyyy-M-d"),
]


def test_parse_day_text(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "t string")
    got = df.select("t", parse_day_text("t").alias("d"), day_style("t").alias("s")).collect()
    for row, (_, want, style) in zip(got, DATE_CASES):
        assert row.d == want, row
        assert row.s == style, row


def test_effective_cost_and_flags(spark):
    rows = [
        # cost, estimate, local, program, placement, expected m, flags (L, P, S, N)
        (0, 40, 0, 0, None, 40, (False, False, False, True)),
        (None, 40, 0, 0, "Cable - National", None, (False, False, False, True)),
        (-5, 40, 2, 0, "Satellite", -5, (True, False, True, False)),
        (0, None, 0, -1, "Satellite", None, (False, True, False, False)),
        (10, 1, None, 0, "Cable - National", 10, (False, False, False, False)),
        (10, 1, 0, None, "Satellite", 10, (False, False, False, False)),
        (10, 1, 0, 0, "satellite", 10, (False, False, False, True)),
        (10, 1, 0, 0, "PI ", 10, (False, False, False, True)),
        (10, 1, 0, 0, "PI", 10, (False, False, False, False)),
        (10, 1, 0, 0, "", 10, (False, False, False, True)),
        (10, 1, 0, 0, "Streaming", 10, (False, False, False, False)),
    ]
    df = spark.createDataFrame(
        [(None if c is None else Decimal(c), None if e is None else Decimal(e), lo, pr, pl)
         for c, e, lo, pr, pl, _, _ in rows],
        "airing_cost decimal(18,2), airing_estimated_value decimal(18,2), local_cover_up int, "
        "program_analysis int, placement_type string")
    flags = category_flags()
    got = df.select(effective_cost().alias("m"), *[v.alias(k) for k, v in flags.items()]).collect()
    for r, (*_, m, want) in zip(got, rows):
        assert (None if r.m is None else int(r.m)) == m
        assert (r.is_local, r.is_program, r.is_satellite, r.is_national) == want
        assert not (r.is_national and (r.is_local or r.is_program or r.is_satellite))


def test_logs(spark):
    values = [0.0, 1.0, 100.0, -1.0, -0.00005, None, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(log_offset("x").alias("o"), log_zero("x").alias("z")).collect()
    for r, v in zip(got, values):
        if v is None:
            assert r.o is None and r.z is None
            continue
        want_o = math.log(v + 1e-4) if v + 1e-4 > 0 else None
        want_z = 0.0 if v == 0 else (math.log(v) if v > 0 else None)
        assert (r.o is None) == (want_o is None) and (r.o is None or r.o == pytest.approx(want_o))
        assert (r.z is None) == (want_z is None) and (r.z is None or r.z == pytest.approx(want_z))


def test_weekday_flags(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(14)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    got = df.select("date", *[v.alias(k) for k, v in weekday_flags().items()]).collect()
    for r in got:
        flags = [r.monday, r.tuesday, r.wednesday, r.thursday, r.friday, r.saturday]
        wd = r.date.weekday()
        assert flags == [1 if i == wd else 0 for i in range(6)]


def test_kpi_names_and_placement_fold(spark):
    names = ["Sales", "SALES ", "Sales ", "Order Count", "site_visits", " new  accounts", "revenue"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_kpi_name_col("n")).collect()]
    assert got == [normalize_kpi_name(n) for n in names]
    assert got[:5] == ["sales", "sales", "sales", "order_count", "site_visits"]
    texts = ["Cable-National", " cable  –  national ", "Cable - National", "PI ", "Broadcast—Local"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    folded = [r[0] for r in df.select(fold_placement("t")).collect()]
    assert folded == ["cable - national", "cable - national", "cable - national", "pi", "broadcast - local"]


@settings(max_examples=60, deadline=None)
@given(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)),
       st.sampled_from(["iso", "us", "slash"]), st.booleans(), st.sampled_from(["", " ", " ", "\t"]))
def test_any_format_gives_the_same_day(spark, day, style, pad_digits, space):
    y, m, d = f"{day.year:04d}", day.month, day.day
    mm, dd = (f"{m:02d}", f"{d:02d}") if pad_digits else (str(m), str(d))
    text = {"iso": f"{y}-{mm}-{dd}", "us": f"{mm}/{dd}/{y}", "slash": f"{y}/{mm}/{dd}"}[style]
    row = spark.createDataFrame([(space + text + space,)], "t string").select(parse_day_text("t")).first()
    assert row[0] == day
