"""The likelihood against a dense normal distribution, and the search for orders."""

import numpy as np
import pytest

from tests.helpers import data_dir
from tillcraft.operators import sarima
from tillcraft.operators.sarima import Orders
from tillcraft.plans import forecast_jobs

CASES = [
    (Orders(), dict(phi=0.4, theta=0.5, seasonal_phi=-0.3, seasonal_theta=0.6)),
    # Neither stationary nor invertible.
    (Orders(), dict(phi=1.3, theta=-1.8, seasonal_phi=0.2, seasonal_theta=1.4)),
    (Orders(2, 0, 1, 0, 1, 2, 4), dict(phi=[0.5, 0.2], theta=0.3, seasonal_phi=[], seasonal_theta=[0.4, -0.2])),
    (Orders(0, 2, 0, 1, 0, 0, 3), dict(phi=[], theta=[], seasonal_phi=0.7, seasonal_theta=[])),
]


def dense_log_likelihood(y, coef, orders):
    """Every value written as a weighted sum of independent errors, one by one."""
    ar, ma = sarima._polys(coef, orders)
    for _ in range(orders.d):
        y = y[1:] - y[:-1]
    for _ in range(orders.seasonal_d):
        y = y[orders.season:] - y[:-orders.season]
    first = orders.p + orders.seasonal_p * orders.season
    u = np.array([sum(a * y[t - j] for j, a in enumerate(ar)) for t in range(first, len(y))])
    weights = np.zeros((len(u), len(u) + len(ma) - 1))
    for t in range(len(u)):
        for j, b in enumerate(ma):
            weights[t, t + len(ma) - 1 - j] = b
    cov = coef["sigma2"] * weights @ weights.T
    return -0.5 * (len(u) * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + u @ np.linalg.solve(cov, u))


@pytest.mark.parametrize("orders,coef", CASES)
def test_likelihood_equals_the_dense_computation(orders, coef):
    y, coef = np.random.default_rng(2).normal(100, 10, 45), coef | {"sigma2": 55.0}
    assert sarima.log_likelihood(y, coef, orders) == pytest.approx(dense_log_likelihood(y, coef, orders), rel=1e-9)


@pytest.mark.parametrize("orders", [Orders(), Orders(2, 1, 0, 0, 1, 1), Orders(0, 1, 2, 1, 0, 0), Orders(0, 1, 0, 0, 1, 0)])
def test_no_coefficients_nearby_are_likelier(orders):
    draw = np.random.default_rng(7)
    y = 300 + 40 * np.sin(np.arange(200) * 2 * np.pi / 7) + np.cumsum(draw.normal(0, 5, 200)) + draw.normal(0, 9, 200)
    coef = sarima.fit(y, orders)
    assert coef["status"] == "ok" and [len(coef[c]) for c in sarima.COEFFICIENTS] == list(orders.sizes)
    best = sarima.log_likelihood(y, coef, orders)
    for c in (*sarima.COEFFICIENTS, "sigma2"):
        for i in range(np.size(coef[c])):
            for step in (-0.02, 0.02):
                moved = np.atleast_1d(np.array(coef[c], float))
                moved[i] += step * max(1, abs(moved[i]))
                changed = coef | {c: moved if c != "sigma2" else float(moved[0])}
                assert sarima.log_likelihood(y, changed, orders) <= best + 1e-6


def test_forecast_is_the_conditional_mean():
    # The dense distribution of the series with its next values gives the same means.
    orders, y = Orders(0, 1, 1, 0, 1, 1, 4), np.random.default_rng(1).normal(50, 5, 40)
    coef = dict(phi=[], theta=0.6, seasonal_phi=[], seasonal_theta=-0.4, sigma2=3.0)
    full, ma = sarima._differencing(orders), sarima._polys(coef, orders)[1]
    n, ahead = len(y) - len(full) + 1, 9
    weights = np.array([np.r_[np.zeros(t), ma[::-1], np.zeros(n + ahead - t - 1)] for t in range(n + ahead)])
    cov, u = weights @ weights.T, sarima._applied(full, y)
    future = cov[n:, :n] @ np.linalg.solve(cov[:n, :n], u)
    values = list(y)
    for step in future:
        values.append(step - sum(full[j] * values[-j] for j in range(1, len(full))))
    assert np.allclose(sarima.forecast(y, coef, ahead, orders)[0], values[len(y):])


def test_order_search_ranks_all_candidates(spark):
    root = data_dir("sf0.001")
    rows = sorted(forecast_jobs.forecast_order_search(spark, root).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 37)) and len({tuple(r)[:4] for r in rows}) == 36
    assert all(a.mae <= b.mae for a, b in zip(rows, rows[1:]))
    y = [float(r.revenue) for r in forecast_jobs.daily_revenue_calendar(spark, root).orderBy("day").collect()]
    past = y[:-30]
    for _ in range(30):
        past.append(past[-1] + past[-7] - past[-8])
    plain = np.mean(np.abs(np.maximum(past[-30:], 0) - np.array(y[-30:])))
    assert next(r.mae for r in rows if tuple(r)[:4] == (0, 0, 0, 0)) == pytest.approx(plain)
