"""Model properties: k-means fixed points, seasonal ARIMA behaviour, sentiment laws."""

import numpy as np
import pandas as pd
import pytest

from tillcraft.operators import forecast as fc
from tillcraft.operators import sarima


def _jobs_during(spark, work) -> int:
    context = spark.sparkContext
    context.setJobGroup("counted", "counted")
    try:
        work()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup("counted"))


def _simulate(params, n, s=7, seed=3, sd=2.0):
    phi, theta, sphi, stheta = params
    coef = dict(phi=phi, theta=theta, seasonal_phi=sphi, seasonal_theta=stheta)
    ar, ma = sarima._polys(coef, sarima.Orders(season=s))
    ar = np.convolve(ar, sarima._differencing(sarima.Orders(season=s)))
    rng = np.random.default_rng(seed)
    e = rng.normal(0, sd, n + 200)
    y = np.zeros(n + 200)
    for t in range(len(y)):
        v = e[t]
        for j in range(1, len(ar)):
            if t - j >= 0:
                v -= ar[j] * y[t - j]
        for j in range(1, len(ma)):
            if t - j >= 0:
                v += ma[j] * e[t - j]
        y[t] = v
    return y[200:] + 500.0


def test_sarima_recovers_coefficients():
    y = _simulate((0.6, 0.3, 0.4, -0.5), 1500)
    c = sarima.fit(y)
    assert c["status"] == "ok"
    est = np.concatenate([c["phi"], c["theta"], c["seasonal_phi"], c["seasonal_theta"]])
    assert np.allclose(est, [0.6, 0.3, 0.4, -0.5], atol=0.12)
    assert abs(c["sigma2"] - 4.0) < 0.6


def test_sarima_zero_coefficients_continue_weekly_pattern():
    y = np.tile([1.0, 2, 3, 4, 5, 6, 7], 10) + np.repeat(np.arange(10.0), 7)
    zero = dict(phi=0.0, theta=0.0, seasonal_phi=0.0, seasonal_theta=0.0, sigma2=1.0)
    mean, lo, hi = sarima.forecast(y, zero, horizon=30)
    t = len(y) - 1
    for h in range(1, 31):
        k = -(-h // 7)
        assert mean[h - 1] == pytest.approx(y[t + h - 7 * k] + k * (y[t] - y[t - 7]))
    psi = np.array([j // 7 + 1 for j in range(30)], dtype=float)
    assert np.allclose((hi - mean) / sarima.Z95, np.sqrt(np.cumsum(psi ** 2)))


def test_sarima_interval_covers_held_out_points():
    y = _simulate((0.5, 0.2, 0.3, -0.4), 1200, seed=11)
    hits, total = 0, 0
    for cut in range(900, 1170, 30):
        c = sarima.fit(y[:cut])
        mean, lo, hi = sarima.forecast(y[:cut], c, horizon=1)
        hits += int(lo[0] <= y[cut] <= hi[0])
        total += 1
    assert hits / total >= 0.7


def test_forecast_laws_per_key_and_short_series(spark):
    rows = []
    rng = np.random.default_rng(5)
    start = pd.Timestamp("2025-01-01")
    for key, n in (("long", 120), ("short", 10)):
        for d in range(n):
            rows.append((key, (start + pd.Timedelta(days=d)).date(), float(abs(rng.normal(50, 30)))))
    filled = spark.createDataFrame(rows, "k string, day date, revenue double")
    coefs = fc.sarima_fit(filled, ["k"])
    status = {r.k: r.status for r in coefs.collect()}
    assert status["short"] == "too_short"
    out = fc.sarima_forecast(filled, coefs, ["k"]).toPandas()
    assert len(out) == 60
    good = out[out.k == "long"].sort_values("forecast_date")
    assert (good["mean"] >= 0).all() and (good["lower"] >= 0).all()
    assert (good["lower"] <= good["mean"] + 1e-9).all()
    dates = pd.to_datetime(good["forecast_date"])
    assert (dates.diff().dropna() == pd.Timedelta(days=1)).all()
    assert dates.iloc[0] == pd.Timestamp("2025-04-30") + pd.Timedelta(days=1)
    assert out[out.k == "short"]["mean"].isna().all()


def _lexicon(spark):
    # A small word list made up for the test.
    rows = [("good", "opinion", 0.7, 0.6, None), ("bad", "opinion", -0.7, 0.6, None),
            ("very", "intensifier", None, None, 1.3), ("not", "negation", None, None, -0.5)]
    return spark.createDataFrame(rows, "word string, kind string, polarity double, "
                                       "subjectivity double, intensity double")
