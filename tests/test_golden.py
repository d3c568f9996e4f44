"""A hand-worked single-brand case for the dense and sparse feature tables.

The rows are made up for the test: one brand, eight airings, six KPI days and
three media days, covering cost fallback, overlapping categories, an airing in
no category, a true zero, an airing day without a KPI day, a pre-start media
day and channels that are active only through days outside the calendar.
"""

import datetime as dt
from decimal import Decimal

import pytest

from spotmix.plans.features import (
    features_dense,
    features_sparse,
    media_features,
)
from spotmix.sources.tables import AIRINGS_SCHEMA, KPI_SCHEMA, MEDIA_SCHEMA


def D(s):
    return dt.date.fromisoformat(s)


def T(n):
    return dt.datetime(2024, 2, 1, 0, 0, n)


@pytest.fixture(scope="module")
def golden(spark):
    airings = [
        # date, cost, estimate, impressions, local, program, placement
        ("2024-01-01", 100, 999, 1000, 0, 0, "Cable - National"),
        ("2024-01-02", 0, 40, 400, 0, 0, None),
        ("2024-01-02", 30, 0, 300, 1, 1, "Cable - National"),
        ("2024-01-02", 20, 0, 200, 1, 0, "Satellite"),
        ("2024-01-06", 10, 0, 100, 0, 1, "Satellite"),
        ("2024-01-06", 70, 0, 700, 0, 0, "Streaming"),
        ("2024-01-07", 0, 0, 50, 0, 0, "Broadcast - National"),
        ("2024-01-09", 60, 0, 600, 0, 0, "Cable - National"),
    ]
    rows = [(i, 1, 10, 100, D(d), None, Decimal(c), Decimal(e), imp, lo, pr, pl, "Daytime", 30, "Show", T(i))
            for i, (d, c, e, imp, lo, pr, pl) in enumerate(airings)]
    # A restated copy of the first airing, loaded earlier, must lose.
    rows.append((0, 1, 10, 100, D("2024-01-01"), None, Decimal(5), Decimal(5), 5, 0, 0, "Cable - National",
                 "Daytime", 30, "Show", dt.datetime(2024, 1, 1)))
    air = spark.createDataFrame(rows, AIRINGS_SCHEMA)
    kpi = spark.createDataFrame(
        [(1, t, Decimal(s), 1, 1, 1) for t, s in [("12/31/2023", 5), ("2024-01-01", 10), (" 2024/1/2 ", 20),
                                                  ("2024-01-03", 0), ("1/6/2024", 40), ("2024-01-07", 1),
                                                  ("TBD", 99)]], KPI_SCHEMA)
    media = spark.createDataFrame(
        [(1, D(d), Decimal(v), 1, Decimal(o), 1, Decimal(0), 0, Decimal(0), 0)
         for d, v, o in [("2023-12-31", 7, 0), ("2024-01-02", 3, 0), ("2024-01-09", 0, 9)]], MEDIA_SCHEMA)
    return air, kpi, media


def test_dense_golden(golden):
    out = features_dense(*golden).orderBy("date").collect()
    got = [(str(r.date), r.day_index, r.monday, r.tuesday, r.wednesday, r.saturday,
            r.local_cover_up_raw, r.program_raw, r.satellite_variable_raw, r.national_raw,
            r.vod_raw, r.ott_raw, r.hulu_raw, r.other_tv_raw, r.kpi_raw) for r in out]
    assert got == [
        ("2023-12-31", 0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 7.0, 0.0, None, None, 5.0),
        ("2024-01-01", 1, 1, 0, 0, 0, 0.0, 0.0, 0.0, 100.0, 0.0, 0.0, None, None, 10.0),
        ("2024-01-02", 2, 0, 1, 0, 0, 50.0, 30.0, 20.0, 40.0, 3.0, 0.0, None, None, 20.0),
        ("2024-01-03", 3, 0, 0, 1, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, None, 0.0),
        ("2024-01-06", 4, 0, 0, 0, 1, 0.0, 10.0, 0.0, 0.0, 0.0, 0.0, None, None, 40.0),
        ("2024-01-07", 5, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, None, 1.0),
    ]
    first = out[1]
    assert first.local_cover_up_log == pytest.approx(-9.210340, abs=1e-6)
    assert first.national_log == pytest.approx(4.605171, abs=1e-6)
    assert out[5].kpi_log == pytest.approx(0.000100, abs=1e-6)
    assert first.hulu_log is None


def test_sparse_golden(golden):
    out = features_sparse(*golden).orderBy("date").collect()
    got = [(str(r.date), r.monday, r.local_cover_up_raw, r.program_raw, r.satellite_variable_raw,
            r.national_raw, r.vod_raw, r.ott_raw, r.hulu_raw, r.kpi_raw) for r in out]
    assert got == [
        ("2024-01-01", 1, 0.0, 0.0, 0.0, 100.0, None, None, None, 10.0),
        ("2024-01-02", 0, 50.0, 30.0, 20.0, 40.0, 3.0, 0.0, None, 20.0),
        ("2024-01-03", 0, None, None, None, None, None, None, None, 0.0),
        ("2024-01-06", 0, 0.0, 10.0, 0.0, 0.0, None, None, None, 40.0),
        ("2024-01-07", 0, 0.0, 0.0, 0.0, 0.0, None, None, None, 1.0),
    ]
    assert out[0].national_log == pytest.approx(4.605170, abs=1e-6)
    assert out[4].kpi_log == 0.0 and out[1].local_cover_up_log == pytest.approx(3.912023, abs=1e-6)
    assert out[2].national_log is None
    assert "day_index" not in features_sparse(*golden).columns


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_presets_equal_the_two_tables(golden):
    assert _rows(media_features(*golden)) == _rows(features_dense(*golden))
    assert _rows(media_features(*golden, preset="sparse")) == _rows(features_sparse(*golden))


def test_options_override_a_preset(golden):
    out = media_features(*golden, preset="sparse", log_mode=None, day_index=True,
                         include_weekdays=False, measure="impressions")
    assert out.columns[:3] == ["brand_id", "date", "day_index"]
    assert "monday" not in out.columns and "kpi_log" not in out.columns
    got = [(str(r.date), r.day_index, r.national_raw) for r in out.orderBy("date").collect()]
    assert got == [("2024-01-01", 1, 1000.0), ("2024-01-02", 2, 400.0), ("2024-01-03", 3, None),
                   ("2024-01-06", 4, 0.0), ("2024-01-07", 5, 50.0)]
    with pytest.raises(ValueError):
        media_features(*golden, measure="spend")
    with pytest.raises(ValueError):
        media_features(*golden, colour="red")
