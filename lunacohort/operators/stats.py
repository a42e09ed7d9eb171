"""Statistical tests of the event cohorts.

The heavy lifting (counting incidents) stays in Spark aggregations. What
reaches Python is bounded by the calendar, not by the incident volume: a
table of cells (event flag by weekday), or the daily count matrix (dates by
categories), which grows with the number of days covered. Numpy code runs
inside tasks on those small tables, spread over groups or chunks.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from lunacohort.functions import WEEKDAYS


def _upper_gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x), by series or continued fraction."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        while True:
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(log_front) * h


def chi2_upper_tail(statistic: float, dof: float) -> float | None:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    return _upper_gamma_q(dof / 2.0, statistic / 2.0)


@pandas_udf(DoubleType())
def chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Chi-square upper-tail probability, one value per row."""
    return pd.Series([chi2_upper_tail(s, d) if pd.notna(s) and pd.notna(d) else None
                      for s, d in zip(statistic, dof)], dtype="float64")


def chi_square_independence(counts: DataFrame) -> DataFrame:
    """Chi-square test of independence of category and cohort.

    ``counts`` has one row per category with ``n_event`` and
    ``n_non_event``. Cells with an expected count of 0 (an empty cohort)
    add nothing; the p-value is null when there is one category or an
    empty cohort.
    """
    whole = Window.partitionBy()
    withtot = (counts
               .withColumn("t_event", F.sum("n_event").over(whole))
               .withColumn("t_non", F.sum("n_non_event").over(whole)))
    n = F.col("t_event") + F.col("t_non")
    row = F.col("n_event") + F.col("n_non_event")

    def cell(obs: Column, col_total: Column) -> Column:
        expected = row.cast("double") * col_total / n
        return F.when(expected > 0, (obs - expected) * ((obs - expected) / expected)) \
            .otherwise(F.lit(0.0))

    summary = withtot.agg(
        F.sum(cell(F.col("n_event"), F.col("t_event"))
              + cell(F.col("n_non_event"), F.col("t_non"))).alias("chi_square"),
        F.count(F.lit(1)).alias("categories"),
        F.max("t_event").alias("t_event"), F.max("t_non").alias("t_non"))
    dof = (F.col("categories") - 1).cast("bigint")
    defined = (dof > 0) & (F.col("t_event") > 0) & (F.col("t_non") > 0)
    return summary.select(
        F.coalesce(F.col("t_event") + F.col("t_non"), F.lit(0)).cast("bigint").alias("n"),
        F.col("categories").cast("bigint").alias("categories"),
        F.coalesce(F.col("chi_square"), F.lit(0.0)).alias("chi_square"), dof.alias("dof"),
        F.when(defined, chi2_sf(F.col("chi_square"), dof.cast("double"))).alias("p_value"))


POISSON_TERMS = ["intercept", "event"] + WEEKDAYS[1:]


def fit_poisson_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Maximum-likelihood Poisson fit of counts on an event flag and weekday.

    ``cells`` holds one row per (event flag, weekday) with ``y`` (sum of
    daily counts) and ``days`` (number of dates): with categorical
    covariates these totals are sufficient statistics of the per-date model.
    Newton-Raphson on the log-likelihood; terms without data come back null.
    """
    cells = cells[cells["days"] > 0]
    cols = {"intercept": np.ones(len(cells)), "event": cells["event"].astype(float).to_numpy()}
    for day in WEEKDAYS[1:]:
        cols[day] = (cells["weekday"] == day).astype(float).to_numpy()
    usable = [t for t in POISSON_TERMS if t == "intercept" or cols[t].any() and
              (t != "event" or not cols[t].all())]
    x = np.column_stack([cols[t] for t in usable]) if len(cells) else np.zeros((0, 0))
    y = cells["y"].to_numpy(dtype=float)
    n = cells["days"].to_numpy(dtype=float)
    coef = dict.fromkeys(POISSON_TERMS)
    if len(cells) and y.sum() > 0:
        beta = np.zeros(len(usable))
        beta[0] = math.log(y.sum() / n.sum())
        for _ in range(100):
            mu = n * np.exp(x @ beta)
            grad = x.T @ (y - mu)
            hess = x.T @ (x * mu[:, None])
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            beta += step
            if np.max(np.abs(step)) < 1e-12:
                break
        coef.update(dict(zip(usable, beta.tolist())))
    return pd.DataFrame({
        "term": POISSON_TERMS,
        "coefficient": [coef[t] for t in POISSON_TERMS],
        "rate_ratio": [math.exp(coef[t]) if coef[t] is not None else None
                       for t in POISSON_TERMS]})


def permutation_counts(matrix: pd.DataFrame, n_perm: int, seed: int) -> pd.DataFrame:
    """Count permutations at least as extreme as observed, per category.

    ``matrix`` holds long-form daily counts ``(incident_date, is_event,
    category, x)``. Each permutation draws as many event dates as observed,
    uniformly among all dates, and compares each category's share of event
    incidents minus its share of the rest with the observed difference.
    """
    dates = np.sort(matrix["incident_date"].unique())
    cats = np.sort(matrix["category"].unique())
    d_idx = pd.Index(dates).get_indexer(matrix["incident_date"])
    c_idx = pd.Index(cats).get_indexer(matrix["category"])
    x = np.zeros((len(dates), len(cats)))
    np.add.at(x, (d_idx, c_idx), matrix["x"].to_numpy(dtype=float))
    event = np.zeros(len(dates), dtype=bool)
    event[d_idx[matrix["is_event"].to_numpy(dtype=bool)]] = True
    n_event = int(event.sum())
    col_tot = x.sum(axis=0)
    day_tot = x.sum(axis=1)
    total = day_tot.sum()

    def stat(ev: np.ndarray, ev_tot: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return ev / ev_tot[..., None] - (col_tot - ev) / (total - ev_tot)[..., None]

    observed = stat(x[event].sum(axis=0), np.array(day_tot[event].sum()))
    rng = np.random.default_rng(seed)
    hits = np.zeros(len(cats))
    done = 0
    batch = max(1, min(n_perm, 2_000_000 // max(len(dates), 1)))
    while done < n_perm:
        size = min(batch, n_perm - done)
        keys = rng.random((size, len(dates)))
        chosen = np.argpartition(keys, n_event - 1, axis=1)[:, :n_event] if n_event else None
        mask = np.zeros((size, len(dates)))
        if chosen is not None:
            np.put_along_axis(mask, chosen, 1.0, axis=1)
        s = stat(mask @ x, mask @ day_tot)
        hits += np.sum(np.abs(s) >= np.abs(observed) - 1e-12, axis=0)
        done += size
    return pd.DataFrame({"category": cats, "statistic": observed,
                         "hits": hits.astype("int64"), "n_perm": n_perm})


def bootstrap_means(group: pd.DataFrame, n_boot: int, seed: int, level: float) -> pd.DataFrame:
    """Percentile bootstrap of each category's daily mean over one weekday's dates."""
    dates = np.sort(group["incident_date"].unique())
    cats = np.sort(group["category"].unique())
    x = np.zeros((len(dates), len(cats)))
    np.add.at(x, (pd.Index(dates).get_indexer(group["incident_date"]),
                  pd.Index(cats).get_indexer(group["category"])),
              group["x"].to_numpy(dtype=float))
    rng = np.random.default_rng(seed)
    draws = rng.integers(0, len(dates), size=(n_boot, len(dates)))
    means = x[draws].mean(axis=1)
    tail = (1 - level) / 2
    return pd.DataFrame({
        "weekday": group["weekday"].iloc[0], "category": cats,
        "n_days": len(dates), "mean": x.mean(axis=0),
        "low": np.quantile(means, tail, axis=0), "high": np.quantile(means, 1 - tail, axis=0),
        "n_resamples": n_boot})
