"""Per-brand regressions and VIFs against brute-force numpy over the dense
table computed independently by DuckDB."""

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_result
from spotmix import jobs
from spotmix.plans.models import DECAYS, backtest_brand, carried_over, contributions_brand
from spotmix.plans.sql import FEATURES_DENSE_SQL

CHANNELS = ["vod", "ott", "hulu", "other_tv"]
ORDER = (["day_index", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
          "local_cover_up_log", "program_log", "satellite_variable_log", "national_log"]
         + [f"{ch}_log" for ch in CHANNELS])


@pytest.fixture(scope="module")
def dense_pd(sf001):
    return duckdb_result(sf001, FEATURES_DENSE_SQL)


def _brand_rows(dense_pd, brand):
    d = dense_pd[(dense_pd.brand_id == brand) & (dense_pd.day_index >= 1)]
    cands = [c for c in ORDER if not (c[:-4] in CHANNELS and d[f"{c[:-4]}_raw"].isna().all())
             and not d[c].isna().all()]
    return d[cands + ["kpi_log"]].dropna().astype(float), cands


def test_ols_matches_numpy(spark, sf001, dense_pd):
    fits = jobs.mmm_ols_fit(spark, sf001).toPandas()
    assert len(fits)
    for brand, fit in fits.groupby("brand_id"):
        d, cands = _brand_rows(dense_pd, brand)
        terms = list(fit.term)
        assert terms[0] == "intercept"
        kept = terms[1:]
        assert kept == [c for c in cands if c in kept]
        x = np.column_stack([np.ones(len(d)), d[kept].to_numpy()])
        assert np.linalg.matrix_rank(x) == x.shape[1]
        for c in cands:
            if c in kept:
                continue
            # a dropped regressor is constant or a combination of earlier kept ones
            earlier = [k for k in kept if cands.index(k) < cands.index(c)]
            basis = np.column_stack([np.ones(len(d)), d[earlier].to_numpy()])
            coef, *_ = np.linalg.lstsq(basis, d[c].to_numpy(), rcond=None)
            assert np.allclose(basis @ coef, d[c].to_numpy(), atol=1e-6)
        y = d["kpi_log"].to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert np.allclose(fit.estimate.to_numpy(), beta, rtol=1e-6, atol=1e-8)
        resid = y - x @ beta
        sigma2 = resid @ resid / (len(y) - x.shape[1])
        se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
        assert np.allclose(fit.std_error.to_numpy(), se, rtol=1e-5)
        r2 = 1 - resid @ resid / ((y - y.mean()) ** 2).sum()
        assert fit.r_squared.iloc[0] == pytest.approx(r2, rel=1e-9)
        assert (fit.n == len(y)).all()


def test_vif_matches_numpy(spark, sf001, dense_pd):
    fits = jobs.mmm_ols_fit(spark, sf001).toPandas()
    vifs = jobs.vif_diagnostics(spark, sf001).toPandas()
    for brand, v in vifs.groupby("brand_id"):
        d, _ = _brand_rows(dense_pd, brand)
        terms = [t for t in fits[fits.brand_id == brand].term if t != "intercept"]
        assert list(v.term) == terms
        for term, got in zip(v.term, v.vif):
            others = [t for t in terms if t != term]
            a = np.column_stack([np.ones(len(d)), d[others].to_numpy()])
            coef, *_ = np.linalg.lstsq(a, d[term].to_numpy(), rcond=None)
            r = d[term].to_numpy() - a @ coef
            r2 = 1 - r @ r / ((d[term] - d[term].mean()) ** 2).sum()
            assert got == pytest.approx(1 / (1 - r2), rel=1e-6)


def test_pruning_rules(spark, sf001):
    pruned = jobs.vif_feature_pruning(spark, sf001).toPandas()
    for _, p in pruned.groupby("brand_id"):
        kept = p[p.kept]
        assert len(kept) >= 1
        assert (kept.final_vif.dropna() <= 10).all() or len(kept) == 1
        steps = sorted(p.removed_step.dropna().astype(int))
        assert steps == list(range(1, len(steps) + 1))
        assert p[~p.kept].final_vif.isna().all()


def test_fit_by_settings_uses_each_brands_settings(spark, sf001):
    from spotmix.plans.sql import FEATURES_BY_BRAND_CONFIG_SQL

    by_config = duckdb_result(sf001, FEATURES_BY_BRAND_CONFIG_SQL)
    fits = jobs.mmm_fit_by_brand_config(spark, sf001).toPandas()
    assert set(fits.brand_id) <= set(by_config.brand_id)
    for brand, fit in fits.groupby("brand_id"):
        d = by_config[(by_config.brand_id == brand) & (by_config.day_index >= 1)]
        assert (fit.measure == d.measure.iloc[0]).all() and (fit.kpi_column == d.kpi_column.iloc[0]).all()
        weekdays_on = d.monday.notna().all()
        kept = list(fit.term)[1:]
        assert weekdays_on or not any(t in kept for t in ORDER[1:7])
        rows, _ = _brand_rows(d, brand)
        x = np.column_stack([np.ones(len(rows)), rows[kept].to_numpy()])
        beta, *_ = np.linalg.lstsq(x, rows["kpi_log"].to_numpy(), rcond=None)
        assert np.allclose(fit.estimate.to_numpy(), beta, rtol=1e-6, atol=1e-8)


def _known_model(days=150):
    """Made-up rows of one brand whose KPI is exp(2 + 0.3 program_log + 0.1 vod_log) - 0.0001."""
    rng = np.random.default_rng(3)
    date = pd.date_range("2024-01-01", periods=days)
    rows = pd.DataFrame({"brand_id": 7, "date": date.date, "day_index": np.arange(1, days + 1)})
    for i, name in enumerate(ORDER[1:7]):
        rows[name] = (date.weekday == i).astype(int)
    for name in ["local_cover_up", "program", "satellite_variable", "national", *CHANNELS]:
        used = name in ("program", "vod")
        rows[f"{name}_raw"] = rng.uniform(0, 100, days) if used else (None if name in CHANNELS else 0.0)
        rows[f"{name}_log"] = np.log(rows[f"{name}_raw"].astype(float) + 0.0001)
    rows["kpi_log"] = 2 + 0.3 * rows.program_log + 0.1 * rows.vod_log
    rows["kpi_raw"] = np.exp(rows.kpi_log) - 0.0001
    return rows


def test_contributions_of_a_known_model():
    rows = _known_model()
    out = contributions_brand(rows).set_index("feature")
    assert list(out.index) == ["program", "vod", "baseline"]
    floor = np.log(0.0001)
    without_program = np.exp(2 + 0.3 * floor + 0.1 * rows.vod_log) - 0.0001
    without_media = np.exp(2 + 0.4 * floor) - 0.0001
    gain = (rows.kpi_raw - without_program).sum()
    assert out.contribution["program"] == pytest.approx(gain)
    assert out.return_per_dollar["program"] == pytest.approx(gain / rows.program_raw.sum())
    assert out.contribution["baseline"] == pytest.approx(without_media * len(rows))
    assert out.fitted_total["vod"] == pytest.approx(rows.kpi_raw.sum())
    assert contributions_brand(rows.head(3)).empty


def test_backtest_uses_earlier_days_only():
    rows = _known_model()
    out = backtest_brand(rows, 90)
    assert [str(m) for m in out.month] == ["2024-04-01", "2024-05-01"]
    assert list(out.fit_days) == [91, 121] and list(out.test_days) == [30, 29]
    assert np.allclose(out.rmse_log, 0, atol=1e-8) and (out.naive_rmse_log > 0.1).all()
    shifted = rows.copy()
    shifted.loc[121:, "kpi_log"] += 1.0
    later = backtest_brand(shifted, 90)
    assert np.allclose(later.rmse_log, [0, 1], atol=1e-8) and np.allclose(later.bias_log, [0, -1], atol=1e-8)


def test_contributions_and_backtest_jobs(spark, sf001, dense_pd):
    parts = jobs.media_contributions(spark, sf001).toPandas()
    assert set(parts[parts.feature == "baseline"].brand_id) == set(parts.brand_id) <= set(dense_pd.brand_id)
    tests = jobs.mmm_backtest(spark, sf001).toPandas()
    assert len(tests) and (tests.fit_days >= 90).all() and not tests.duplicated(["brand_id", "month"]).any()


def test_carryover_matches_a_direct_double_loop(spark, sf001, dense_pd):
    got = jobs.mmm_carryover_fit(spark, sf001).toPandas()
    assert (got.groupby("brand_id").size() == 10).all() and (got.groupby("brand_id").chosen.sum() == 1).all()
    spots = jobs.daily_category_cost(spark, sf001).toPandas()
    media = jobs.media_days(spark, sf001).toPandas()
    sales = jobs.select_kpi(spark, sf001).toPandas().dropna()
    for brand, fits in list(got.groupby("brand_id"))[:3]:
        rows = dense_pd[(dense_pd.brand_id == brand) & (dense_pd.day_index >= 1) & dense_pd.kpi_log.notna()]
        rows = rows[pd.to_datetime(rows.date).isin(pd.to_datetime(sales[sales.brand_id == brand].date))]
        at = pd.to_datetime(rows.date).to_numpy()
        amounts = [(spots, f"{c}_raw") for c in ("local_cover_up", "program", "satellite_variable", "national")]
        amounts += [(media, f"{c}_spend") for c in CHANNELS if rows[f"{c}_raw"].notna().all()]
        designs, known = {}, np.ones(len(rows), bool)
        for decay in DECAYS:
            x = [np.ones(len(rows)), *[rows[c].to_numpy(float) for c in ORDER[:7]]]
            for table, column in amounts:
                own = table[table.brand_id == brand]
                gap = (at[:, None] - pd.to_datetime(own.date).to_numpy()[None]).astype("timedelta64[D]").astype(int)
                weight = np.where(gap >= 0, decay ** np.maximum(gap, 0).astype(float), 0)
                raised = weight @ own[column].fillna(0).to_numpy(float) + 0.0001
                known &= raised > 0
                x.append(np.log(np.maximum(raised, 1e-300)))
            designs[decay] = np.column_stack(x)
        y, want = rows.kpi_log.to_numpy(float)[known], []
        for design in designs.values():
            resid = y - design[known] @ np.linalg.lstsq(design[known], y, rcond=None)[0]
            want.append(1 - resid @ resid / ((y - y.mean()) ** 2).sum())
        assert (fits.n == known.sum()).all() and list(fits.decay) == DECAYS
        assert list(fits.r_squared) == pytest.approx(want, abs=1e-6)
        assert fits.r_squared[fits.chosen].iloc[0] == pytest.approx(max(want), abs=1e-6)


def test_carried_amounts_decay_over_calendar_days():
    days, spent = np.array([3, 4, 8]), np.array([[8.0], [4.0], [1.0]])
    assert carried_over(days, spent, 0.5, np.array([8, 2, 3, 5, 4])).ravel().tolist() == [1 + 0.5, 0, 8, 4, 8]
    assert carried_over(days, spent, 0.0, np.array([3, 5, 8])).ravel().tolist() == [8, 0, 1]
