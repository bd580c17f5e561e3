"""Daily revenue series and per-key seasonal ARIMA forecasts.

Spark reduces the sales to one gap-filled daily series per key (a product
category, a city, or nothing for the shop total). Each series is bounded by
the length of the calendar, not by the number of sales, so fitting one per
group with ``applyInPandas`` keeps every task small however large the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.functions import clip_at_zero
from tillcraft.operators import sarima
from tillcraft.schemas import TOTAL_MONEY
from tillcraft.shipping import ship_module_by_value

COEF_FIELDS = [*sarima.COEFFICIENTS, "sigma2"]
_SERIES = "_series"


def daily_revenue(sales: DataFrame, keys: Sequence[str] = (), date_col: str = "sale_date"
                  ) -> DataFrame:
    """Exact revenue per key and sale day."""
    return (sales.groupBy(*keys, F.col(date_col).alias("day"))
            .agg(F.sum("revenue").cast(TOTAL_MONEY).alias("revenue")))


def fill_calendar(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per key and day from the key's first to last day; gaps are 0."""
    keys = list(keys)
    bounds = daily.groupBy(*keys).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return (days.join(daily, keys + ["day"], "left")
            .select(*keys, "day", F.coalesce("revenue", F.lit(0).cast(TOTAL_MONEY)).alias("revenue")))


def recent_history(filled: DataFrame, keys: Sequence[str] = (), days: int = 90) -> DataFrame:
    """The last ``days`` days of each key's series, ending at its last day."""
    keys = list(keys)
    if not keys:
        last = filled.select(F.max("day")).scalar()
        return filled.filter(F.col("day") > F.date_sub(last, days))
    last = filled.groupBy(*keys).agg(F.max("day").alias("_last"))
    return (filled.join(last, keys).filter(F.col("day") > F.date_sub("_last", days))
            .drop("_last"))


def forecast_summary(fc: DataFrame, keys: Sequence[str] = (), value: str = "mean",
                     date: str = "forecast_date") -> DataFrame:
    """Horizon total and the best and worst days (ties to the earliest day)."""
    v, d = F.col(value), F.col(date)
    return (fc.groupBy(*keys)
            .agg(F.sum(v).alias("total"),
                 F.min_by(d, F.struct((-v).alias("k"), d.alias("d"))).alias("best_day"),
                 F.max(v).alias("best_value"),
                 F.min_by(d, F.struct(v.alias("k"), d.alias("d"))).alias("worst_day"),
                 F.min(v).alias("worst_value")))


def series_until(filled: DataFrame, back: Sequence[int], least_days: int = 60) -> DataFrame:
    """The series as it stood ``back`` days before its last day, once per entry.

    Adds ``cutoff``; one that leaves fewer than ``least_days`` days is left out.
    """
    ends = filled.select(F.struct(F.min("day").alias("lo"), F.max("day").alias("hi"))).scalar()
    cutoffs = F.array(*[F.date_sub(ends["hi"], n) for n in back])
    return (filled.withColumn("cutoff", F.explode(cutoffs))
            .filter((F.col("day") <= F.col("cutoff")) & (F.datediff("cutoff", ends["lo"]) + 1 >= least_days)))


def against_actual(forecast: DataFrame, filled: DataFrame) -> DataFrame:
    """Forecasts per ``cutoff`` beside what really sold (``actual``) and the latest
    known revenue of the same weekday (``naive``)."""
    weeks = F.ceil(F.datediff("forecast_date", "cutoff") / 7) * 7
    actual = filled.select(F.col("day").alias("forecast_date"), F.col("revenue").alias("actual"))
    naive = filled.select(F.col("day").alias("_same"), F.col("revenue").alias("naive"))
    return (forecast.withColumn("_same", F.date_sub("forecast_date", weeks.cast("int")))
            .join(actual, "forecast_date").join(naive, "_same")
            .select("cutoff", "forecast_date", "actual", "naive", "mean", "lower", "upper"))


def forecast_errors(compared: DataFrame) -> DataFrame:
    """Per cutoff: mean absolute errors of the forecast and of ``naive``, and the
    share of days inside the interval."""
    off = lambda c: F.avg(F.abs(F.col(c).cast("double") - F.col("actual").cast("double")))
    inside = F.col("actual").cast("double").between(F.col("lower"), F.col("upper")).cast("double")
    return compared.groupBy("cutoff").agg(off("mean").alias("mean_error"), off("naive").alias("naive_error"),
                                          F.avg(inside).alias("inside_share"))


def _keyed(filled: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return filled, list(keys)
    return filled.withColumn(_SERIES, F.lit(0)), [_SERIES]


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition series by key into the session's shuffle partitions.

    The series are small in bytes but each fit is CPU-heavy, so letting
    adaptive execution merge them by size would run the fits one after
    another in a single task; an explicit partition count is kept as is.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *keys)


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def sarima_fit(filled: DataFrame, keys: Sequence[str] = (), orders: sarima.Orders = sarima.Orders()) -> DataFrame:
    """One row per key: the coefficients phi, theta, seasonal_phi and
    seasonal_theta (arrays as long as their order), sigma2, the series' first
    and last day, points used and a status."""
    data, gkeys = _keyed(filled.withColumn("revenue", F.col("revenue").cast("double")), keys)
    schema = (_key_schema(data, gkeys) + ", phi array<double>, theta array<double>, "
              "seasonal_phi array<double>, seasonal_theta array<double>, sigma2 double, first_day date, last_day date, "
              "n_days int, n_used int, status string")

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        coef = sarima.fit(pdf["revenue"].to_numpy(dtype=float), orders)
        row = {k: pdf[k].iloc[0] for k in gkeys}
        row.update({f: coef[f] for f in COEF_FIELDS})
        row.update(first_day=pdf["day"].iloc[0], last_day=pdf["day"].iloc[-1],
                   n_days=len(pdf), n_used=coef["n_used"], status=coef["status"])
        return pd.DataFrame([row])

    spread = _spread(data, gkeys) if keys else data
    out = spread.groupBy(*gkeys).applyInPandas(fit_group, schema)
    return out.drop(_SERIES) if not keys else out


def sarima_forecast(filled: DataFrame, coefficients: DataFrame, keys: Sequence[str] = (),
                    horizon: int = 30, orders: sarima.Orders = sarima.Orders(),
                    z: float = sarima.Z95) -> DataFrame:
    """Dated forecasts per key from stored coefficients, then clipped.

    ``mean`` and ``lower`` below 0 become 0 and ``upper`` is never clipped;
    the interval is computed before clipping, so ``upper`` can fall below a
    clipped mean. Keys whose fit failed get NULL values.
    """
    coef_cols = COEF_FIELDS
    data, gkeys = _keyed(filled.withColumn("revenue", F.col("revenue").cast("double")), keys)
    coefs, _ = _keyed(coefficients.select(*keys, *coef_cols), keys)
    schema = (_key_schema(data, gkeys) + ", forecast_date date, raw_mean double, "
              "raw_lower double, raw_upper double")

    def forecast_group(series: pd.DataFrame, coef: pd.DataFrame) -> pd.DataFrame:
        if series.empty:
            return pd.DataFrame(columns=gkeys + ["forecast_date", "raw_mean", "raw_lower", "raw_upper"])
        series = series.sort_values("day")
        last = pd.Timestamp(series["day"].iloc[-1])
        dates = [(last + pd.Timedelta(days=h)).date() for h in range(1, horizon + 1)]
        c = coef.iloc[0].to_dict() if len(coef) else {}
        if len(coef) and sarima.is_finite_coef(c):
            mean, lo, hi = sarima.forecast(series["revenue"].to_numpy(dtype=float), c,
                                           horizon=horizon, orders=orders, z=z)
        else:
            mean = lo = hi = np.full(horizon, np.nan)
        out = pd.DataFrame({"forecast_date": dates, "raw_mean": mean, "raw_lower": lo,
                            "raw_upper": hi})
        for k in gkeys:
            out.insert(0, k, series[k].iloc[0])
        return out[gkeys + ["forecast_date", "raw_mean", "raw_lower", "raw_upper"]]

    if keys:
        data, coefs = _spread(data, gkeys), _spread(coefs, gkeys)
    raw = (data.groupBy(*gkeys).cogroup(coefs.groupBy(*gkeys))
           .applyInPandas(forecast_group, schema))
    nan_to_null = lambda c: F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    out = raw.select(*gkeys, "forecast_date",
                     clip_at_zero(nan_to_null(F.col("raw_mean"))).alias("mean"),
                     clip_at_zero(nan_to_null(F.col("raw_lower"))).alias("lower"),
                     nan_to_null(F.col("raw_upper")).alias("upper"))
    return out.drop(_SERIES) if not keys else out


def order_search(filled: DataFrame, candidates: Sequence[sarima.Orders], holdout: int = 30,
                 least_days: int = 90) -> DataFrame:
    """How well each candidate forecasts the last ``holdout`` days, which it never saw.

    ``mae`` is the mean absolute error of the forecast mean, clipped at 0; ``rank`` 1
    is the smallest, ties go to the smaller orders. A failed fit has neither. The
    candidates are fitted side by side; a series under ``least_days`` gives no rows.
    """
    fields = ["p", "q", "seasonal_p", "seasonal_q"]

    def try_out(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < least_days:
            return pd.DataFrame(columns=fields + ["mae"])
        orders = candidates[int(pdf["candidate"].iloc[0])]
        y = pdf.sort_values("day")["revenue"].to_numpy(dtype=float)
        coef, mae = sarima.fit(y[:-holdout], orders), np.nan
        if sarima.is_finite_coef(coef):
            mean = sarima.forecast(y[:-holdout], coef, holdout, orders)[0]
            mae = np.mean(np.abs(np.maximum(mean, 0) - y[-holdout:]))
        return pd.DataFrame([{f: getattr(orders, f) for f in fields} | {"mae": mae}])

    copies = filled.select("day", F.col("revenue").cast("double").alias("revenue"),
                           F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1))).alias("candidate"))
    tried = (_spread(copies, ["candidate"]).groupBy("candidate")
             .applyInPandas(try_out, "p int, q int, seasonal_p int, seasonal_q int, mae double")
             .withColumn("mae", F.when(~F.isnan("mae"), F.col("mae"))))
    order = Window.orderBy(F.col("mae").asc_nulls_last(), *fields)
    return tried.withColumn("rank", F.when(F.col("mae").isNotNull(), F.row_number().over(order)))


ship_module_by_value(__name__)
ship_module_by_value(sarima.__name__)
