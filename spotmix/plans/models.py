"""Per-brand marketing-mix regressions and collinearity diagnostics.

Spark builds the per-brand design (one row per calendar day, at most a few
thousand per brand) and ``applyInPandas`` fits each brand in one task with
numpy; nothing is collected to the driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmix.functions import CATEGORIES, CHANNELS, WEEKDAYS

# The per-brand functions travel to the Python workers with their code, so
# executors need numpy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATES = (["day_index", *WEEKDAYS] + [f"{c}_log" for c, _ in CATEGORIES]
              + [f"{ch}_log" for ch in CHANNELS])
FIT_SCHEMA = ("brand_id long, term string, estimate double, std_error double, t_value double, "
              "n long, r_squared double")
VIF_SCHEMA = "brand_id long, term string, vif double"
PRUNE_SCHEMA = "brand_id long, term string, kept boolean, removed_step int, final_vif double"
CONTRIBUTION_SCHEMA = ("brand_id long, feature string, contribution double, spend double, "
                       "return_per_dollar double, fitted_total double, kpi_total double")
BACKTEST_SCHEMA = ("brand_id long, month date, fit_days long, test_days long, rmse_log double, "
                   "bias_log double, naive_rmse_log double")
CARRYOVER_SCHEMA = "brand_id long, decay double, n long, r_squared double, chosen boolean"
DECAYS = [step / 10 for step in range(10)]  # share of a day's advertising that still works a day later
LOG_OFFSET = 0.0001  # added to every raw before its log
VIF_LIMIT = 10.0  # largest variance inflation factor a kept regressor may have


def _candidates(pdf: pd.DataFrame) -> list[str]:
    """Regressors present for the brand: weekdays when filled, channel logs
    of active channels (non-null raw)."""
    out = []
    for c in CANDIDATES:
        if c in WEEKDAYS and pdf[c].isna().all():
            continue
        if c.endswith("_log") and c[:-4] in CHANNELS and pdf[f"{c[:-4]}_raw"].isna().all():
            continue
        out.append(c)
    return out


def select_regressors(x: np.ndarray, names: list[str]) -> list[int]:
    """Drop constant regressors, then keep each one only if it is not a
    linear combination of the intercept and the regressors kept before it
    (the same set as dropping, while rank-deficient, the last regressor that
    depends on earlier ones)."""
    keep = [j for j in range(x.shape[1]) if np.ptp(x[:, j]) != 0]
    chosen: list[int] = []
    basis = np.ones((x.shape[0], 1))
    rank = 1
    for j in keep:
        trial = np.column_stack([basis, x[:, j]])
        r = np.linalg.matrix_rank(trial)
        if r > rank:
            chosen.append(j)
            basis, rank = trial, r
    return chosen


def _design(pdf: pd.DataFrame):
    names = _candidates(pdf)
    cols = names + ["kpi_log"]
    data = pdf[cols].apply(pd.to_numeric, errors="coerce").dropna()
    x = data[names].to_numpy(dtype=float)
    y = data["kpi_log"].to_numpy(dtype=float)
    chosen = select_regressors(x, names) if len(data) else []
    return [names[j] for j in chosen], x[:, chosen], y


def ols(x: np.ndarray, y: np.ndarray):
    """Coefficients, standard errors and R² of y on [1, x]."""
    n = len(y)
    design = np.column_stack([np.ones(n), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    rss = float(resid @ resid)
    dof = n - design.shape[1]
    sigma2 = rss / dof
    cov = sigma2 * np.linalg.pinv(design.T @ design)
    se = np.sqrt(np.clip(np.diag(cov), 0, None))
    tss = float(((y - y.mean()) ** 2).sum())
    r2 = 1 - rss / tss if tss > 0 else None
    return beta, se, r2


def fit_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    """OLS of kpi_log on the brand's kept regressors."""
    empty = pd.DataFrame(columns=["brand_id", "term", "estimate", "std_error", "t_value", "n", "r_squared"])
    names, x, y = _design(pdf)
    n, p = len(y), len(names) + 1
    if n <= p:
        return empty
    beta, se, r2 = ols(x, y)
    t = [b / s if s > 0 else None for b, s in zip(beta, se)]
    return pd.DataFrame({
        "brand_id": int(pdf["brand_id"].iloc[0]), "term": ["intercept", *names],
        "estimate": beta, "std_error": se, "t_value": t, "n": n, "r_squared": r2,
    })


def r_squared(others: np.ndarray, target: np.ndarray) -> float:
    """R² of target regressed on an intercept and ``others``."""
    design = np.column_stack([np.ones(len(target)), others])
    beta, *_ = np.linalg.lstsq(design, target, rcond=None)
    resid = target - design @ beta
    tss = float(((target - target.mean()) ** 2).sum())
    return 1.0 - float(resid @ resid) / tss


def vif_values(x: np.ndarray) -> list[float | None]:
    """VIF of each column against an intercept and the other columns; null
    when the column is an exact combination of the others (R² of 1)."""
    out: list[float | None] = []
    for j in range(x.shape[1]):
        r2 = r_squared(np.delete(x, j, axis=1), x[:, j])
        out.append(None if 1.0 - r2 <= 1e-12 else 1.0 / (1.0 - r2))
    return out


def vif_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    names, x, y = _design(pdf)
    if len(y) <= len(names) + 1 or not names:
        return pd.DataFrame(columns=["brand_id", "term", "vif"])
    return pd.DataFrame({"brand_id": int(pdf["brand_id"].iloc[0]), "term": names, "vif": vif_values(x)})


def prune_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    """Remove the most collinear term (ties: the later one) while the largest
    VIF exceeds VIF_LIMIT and more than one term remains."""
    names, x, y = _design(pdf)
    cols = ["brand_id", "term", "kept", "removed_step", "final_vif"]
    if len(y) <= len(names) + 1 or not names:
        return pd.DataFrame(columns=cols)
    remaining = list(range(len(names)))
    removed: dict[int, int] = {}
    step = 0
    while True:
        vifs = vif_values(x[:, remaining])
        scores = [np.inf if v is None else v for v in vifs]
        worst = max(range(len(remaining)), key=lambda i: (scores[i], i))
        if scores[worst] <= VIF_LIMIT or len(remaining) == 1:
            final = dict(zip(remaining, vifs))
            break
        step += 1
        removed[remaining.pop(worst)] = step
    brand = int(pdf["brand_id"].iloc[0])
    rows = [(brand, names[j], j not in removed, removed.get(j), final.get(j)) for j in range(len(names))]
    out = pd.DataFrame(rows, columns=cols)
    out["removed_step"] = out["removed_step"].astype("Int32")
    return out


def contributions_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    """What the fitted KPI would lose without each media term, and without all."""
    data = pdf.dropna(subset=[*_candidates(pdf), "kpi_log"])
    names, x, y = _design(data)
    if len(y) <= len(names) + 1:
        return pd.DataFrame(columns=["brand_id", "feature", "contribution", "spend", "return_per_dollar",
                                     "fitted_total", "kpi_total"])
    beta = ols(x, y)[0]
    floor = np.log(LOG_OFFSET)

    def fitted_without(terms: list[int]) -> float:
        changed = x.copy()
        changed[:, terms] = floor
        return float((np.exp(beta[0] + changed @ beta[1:]) - LOG_OFFSET).sum())

    media = [j for j, name in enumerate(names) if name.endswith("_log")]
    total = fitted_without([])
    rows = []
    for j in media:
        feature = names[j].removesuffix("_log")
        gain = total - fitted_without([j])
        spend = float(data[f"{feature}_raw"].sum())
        rows.append((feature, gain, spend, gain / spend if spend > 0 else None))
    rows.append(("baseline", fitted_without(media), None, None))
    out = pd.DataFrame(rows, columns=["feature", "contribution", "spend", "return_per_dollar"])
    return out.assign(brand_id=int(pdf["brand_id"].iloc[0]), fitted_total=total,
                      kpi_total=float(data["kpi_raw"].sum()))


def backtest_brand(pdf: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """Errors of each month's predictions by a fit on all earlier days."""
    names = _candidates(pdf)
    data = pdf.dropna(subset=[*names, "kpi_log"])
    x, y = data[names].to_numpy(dtype=float), data["kpi_log"].to_numpy(dtype=float)
    months = pd.to_datetime(data["date"]).to_numpy().astype("datetime64[M]")
    rows = []
    for month in np.unique(months):
        before, within = months < month, months == month
        if before.sum() < max(min_days, 1):
            continue
        kept = select_regressors(x[before], names)
        if before.sum() <= len(kept) + 1:
            continue
        design = np.column_stack([np.ones(len(y)), x[:, kept]])
        beta, *_ = np.linalg.lstsq(design[before], y[before], rcond=None)
        error = design[within] @ beta - y[within]
        naive = y[before].mean() - y[within]
        rows.append((int(pdf["brand_id"].iloc[0]), month.astype("datetime64[D]").item(), int(before.sum()),
                     int(within.sum()), float(np.sqrt((error ** 2).mean())), float(error.mean()),
                     float(np.sqrt((naive ** 2).mean()))))
    return pd.DataFrame(rows, columns=["brand_id", "month", "fit_days", "test_days", "rmse_log", "bias_log",
                                       "naive_rmse_log"])


def carried_over(days: np.ndarray, values: np.ndarray, decay: float, at: np.ndarray) -> np.ndarray:
    """Per day of ``at`` the decayed sum of ``values`` up to it: a value counts
    whole on its own day and ``decay`` times as much with every further one.

    ``days`` are whole numbers in ascending order, one row of ``values`` each;
    days without a row count as 0."""
    total, out, last, place = np.zeros(values.shape[1]), np.zeros((len(at), values.shape[1])), None, 0
    order = np.argsort(at, kind="stable")
    for row in order:
        while place < len(days) and days[place] <= at[row]:
            total = total * decay ** (days[place] - last if last is not None else 0) + values[place]
            last, place = days[place], place + 1
        out[row] = total * decay ** (at[row] - last) if last is not None else 0
    return out


def carryover_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit quality of one brand under each carry-over rate.

    ``pdf`` holds every day with advertising or a row of the model; the latter
    have ``in_model``. No rows if any of the fits is impossible."""
    empty = pd.DataFrame(columns=["brand_id", "decay", "n", "r_squared", "chosen"])
    pdf = pdf.sort_values("date", ignore_index=True)
    inside = pdf["in_model"].to_numpy(dtype=bool)
    model = pdf[inside]
    days = pd.to_datetime(pdf["date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
    names = _candidates(model) if len(model) else []
    media = [c for c in names if c.endswith("_log")]
    spent = pdf[[f"{c[:-4]}_carried" for c in media]].astype(float).fillna(0).to_numpy()
    designs, known = [], model["kpi_log"].notna().to_numpy()
    for decay in DECAYS:
        raised = carried_over(days, spent, decay, days[inside]) + LOG_OFFSET
        with np.errstate(invalid="ignore", divide="ignore"):
            logs = np.where(raised > 0, np.log(raised), np.nan)
        known &= ~np.isnan(logs).any(axis=1)
        designs.append(np.column_stack([model[[c for c in names if c not in media]].astype(float).to_numpy(), logs]))
    y, rows = model["kpi_log"].astype(float).to_numpy()[known], []
    for decay, design in zip(DECAYS, designs):
        x = design[known]
        kept = select_regressors(x, names) if len(x) else []
        if len(x) <= len(kept) + 1:
            return empty
        rows.append((int(pdf["brand_id"].iloc[0]), decay, len(x), ols(x[:, kept], y)[2]))
    out = pd.DataFrame(rows, columns=["brand_id", "decay", "n", "r_squared"])
    best = max(range(len(rows)), key=lambda i: (-1 if rows[i][3] is None else round(rows[i][3], 9), -i))
    return out.assign(chosen=[i == best for i in range(len(rows))])


def _model_rows(features: DataFrame, extra: list[str] = ()) -> DataFrame:
    keep = ["brand_id", *CANDIDATES, *[f"{ch}_raw" for ch in CHANNELS], "kpi_log", *extra]
    present = [c for c in keep if c in features.columns]
    rows = features.filter(F.col("day_index") >= 1).select(*present)
    for c in WEEKDAYS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("int"))
    return rows


def mmm_ols_fit(features: DataFrame) -> DataFrame:
    """One row per (brand_id, term) of each brand's OLS fit."""
    return _model_rows(features).groupBy("brand_id").applyInPandas(fit_brand, FIT_SCHEMA)


def vif_diagnostics(features: DataFrame) -> DataFrame:
    return _model_rows(features).groupBy("brand_id").applyInPandas(vif_brand, VIF_SCHEMA)


def vif_feature_pruning(features: DataFrame) -> DataFrame:
    return _model_rows(features).groupBy("brand_id").applyInPandas(prune_brand, PRUNE_SCHEMA)


def mmm_fit_by_settings(features: DataFrame) -> DataFrame:
    """Fits of features built under each brand's own settings, with the
    settings repeated on every row."""
    settings = features.select("brand_id", "measure", "kpi_column").distinct()
    return mmm_ols_fit(features).join(settings, "brand_id")


def _with_known_kpi(features: DataFrame, kpi_days: DataFrame) -> DataFrame:
    """Leave out days whose sales are unknown: the features show them as 0."""
    known = kpi_days.filter("sales IS NOT NULL").select("brand_id", "date")
    return features.join(known, ["brand_id", "date"], "left_semi")


def media_contributions(features: DataFrame, kpi_days: DataFrame) -> DataFrame:
    """Per brand and media feature, the KPI it brought in and its return per
    dollar, by the brand's regression; 'baseline' is the KPI without media."""
    rows = _model_rows(_with_known_kpi(features, kpi_days), [*[f"{c}_raw" for c, _ in CATEGORIES], "kpi_raw"])
    return rows.groupBy("brand_id").applyInPandas(contributions_brand, CONTRIBUTION_SCHEMA)


def mmm_backtest(features: DataFrame, kpi_days: DataFrame, min_days: int = 90) -> DataFrame:
    """Prediction errors per brand and month, each month predicted by a fit on
    the brand's earlier days (at least ``min_days`` of them)."""
    rows = _model_rows(_with_known_kpi(features, kpi_days), ["date"])
    return rows.groupBy("brand_id").applyInPandas(lambda pdf: backtest_brand(pdf, min_days), BACKTEST_SCHEMA)


def mmm_carryover_fit(features: DataFrame, kpi_days: DataFrame, advertising: DataFrame) -> DataFrame:
    """How well each brand's regression fits when its advertising keeps working
    at each rate of DECAYS; ``chosen`` marks the best.

    ``advertising`` has per brand and day the ``<feature>_carried`` amounts of all
    categories and channels, days outside the model included. It has one row per
    brand and calendar day at most, which is what a task gets of a brand."""
    rows = _model_rows(_with_known_kpi(features, kpi_days), ["date"]).withColumn("in_model", F.lit(True))
    return rows.join(advertising, ["brand_id", "date"], "full") \
        .withColumn("in_model", F.coalesce("in_model", F.lit(False))) \
        .groupBy("brand_id").applyInPandas(carryover_brand, CARRYOVER_SCHEMA)
