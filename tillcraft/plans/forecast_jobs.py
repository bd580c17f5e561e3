"""Revenue forecast jobs: gap-filled daily series and seasonal ARIMA per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators import forecast as fc
from tillcraft.operators.sarima import Orders
from tillcraft.plans.common import joined_sales, table, valid_sales
from tillcraft.plans.oracle_base import with_valid
from tillcraft.schemas import TOTAL_MONEY
from tillcraft.session import new_run_dir


def daily_revenue_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of every day from the first to the last sale, gaps as 0."""
    return fc.fill_calendar(fc.daily_revenue(valid_sales(spark, root)))


def recent_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    """The last 90 days of the gap-filled daily series."""
    return fc.recent_history(daily_revenue_calendar(spark, root), days=90)


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, best and worst day over the last 30 days of the daily series,
    standing in for a 30-day forecast's clipped means."""
    last30 = fc.recent_history(daily_revenue_calendar(spark, root), days=30)
    summary = fc.forecast_summary(last30.withColumnRenamed("revenue", "mean")
                                  .withColumnRenamed("day", "forecast_date"))
    return summary.withColumn("total", F.col("total").cast(TOTAL_MONEY))


def _fit_and_forecast(spark: SparkSession, filled: DataFrame, keys, job: str,
                      summary: bool = False) -> DataFrame:
    """Write the series and coefficients, then forecast from the stored rows."""
    out = new_run_dir(spark, job)
    filled.write.parquet(f"{out}/daily_series")
    series = spark.read.parquet(f"{out}/daily_series")
    fc.sarima_fit(series, keys).write.parquet(f"{out}/coefficients")
    coefs = spark.read.parquet(f"{out}/coefficients")
    coefs.filter(F.col("status").isin("failed", "too_short", "non_finite")) \
        .write.parquet(f"{out}/failed_fits")
    result = fc.sarima_forecast(series, coefs, keys)
    result.write.parquet(f"{out}/forecast")
    written = spark.read.parquet(f"{out}/forecast")
    if summary:
        fc.forecast_summary(written, keys).write.parquet(f"{out}/forecast_summary")
    return written


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next 30 days of shop revenue with a 95% interval."""
    filled = daily_revenue_calendar(spark, root)
    return _fit_and_forecast(spark, filled, (), "daily_revenue_forecast", summary=True)


def forecast_backtest(spark: SparkSession, root: str,
                      back: Sequence[int] = (30, 60, 90, 120, 150, 180)) -> DataFrame:
    """The 30-day forecast refitted at earlier days, beside what really sold.

    Also writes the errors per cutoff.
    """
    out = new_run_dir(spark, "forecast_backtest")
    daily_revenue_calendar(spark, root).write.parquet(f"{out}/daily_series")
    filled = spark.read.parquet(f"{out}/daily_series")
    forecast = _fit_and_forecast(spark, fc.series_until(filled, back), ["cutoff"], "forecast_backtest")
    fc.against_actual(forecast, filled).write.parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    fc.forecast_errors(compared).write.parquet(f"{out}/errors")
    return compared


def daily_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled daily revenue per product category."""
    products = table(spark, root, "products").select("product_id", "category")
    per = valid_sales(spark, root).join(products, "product_id")
    return fc.fill_calendar(fc.daily_revenue(per, ["category"]), ["category"])


def forecast_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecast per product category, one model per category."""
    return _fit_and_forecast(spark, daily_revenue_by_category(spark, root), ["category"],
                             "forecast_by_category")


def _city_series(spark: SparkSession, root: str) -> DataFrame:
    master = joined_sales(spark, root).filter(F.col("city").isNotNull())
    return fc.fill_calendar(fc.daily_revenue(master, ["city"]), ["city"])


def forecast_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecast per shopper city, one model per city."""
    return _fit_and_forecast(spark, _city_series(spark, root), ["city"], "forecast_by_city")


def _category_series(spark: SparkSession, root: str) -> DataFrame:
    master = joined_sales(spark, root)
    return fc.fill_calendar(fc.daily_revenue(master, ["category"]), ["category"])


def sarima_fit_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ARIMA coefficients per category of joined sales."""
    return fc.sarima_fit(_category_series(spark, root), ["category"])


def sarima_forecast_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day forecasts per category of joined sales from stored coefficients."""
    out = new_run_dir(spark, "sarima_forecast_per_key")
    _category_series(spark, root).write.parquet(f"{out}/daily_series")
    series = spark.read.parquet(f"{out}/daily_series")
    fc.sarima_fit(series, ["category"]).write.parquet(f"{out}/coefficients")
    return fc.sarima_forecast(series, spark.read.parquet(f"{out}/coefficients"), ["category"])


def forecast_order_search(spark: SparkSession, root: str) -> DataFrame:
    """Which orders forecast total daily revenue best, of 36 candidates.

    The best one is fitted to the whole series, and its forecast of the next 30
    days is written.
    """
    out = new_run_dir(spark, "forecast_order_search")
    candidates = [Orders(p, 1, q, seasonal_p, 1, seasonal_q)
                  for p in range(3) for q in range(3) for seasonal_p in range(2) for seasonal_q in range(2)]
    daily_revenue_calendar(spark, root).write.parquet(f"{out}/daily_series")
    series = spark.read.parquet(f"{out}/daily_series")
    fc.order_search(series, candidates).write.parquet(f"{out}/candidates")
    tried = spark.read.parquet(f"{out}/candidates")
    best = tried.where("rank = 1").first()
    if best:
        orders = Orders(best.p, 1, best.q, best.seasonal_p, 1, best.seasonal_q)
        fc.sarima_forecast(series, fc.sarima_fit(series, orders=orders), orders=orders).write.parquet(f"{out}/forecast")
    return tried


# DuckDB statements computing the same results as the deterministic jobs above.
_CALENDAR = """
, daily AS (SELECT sale_date AS day, sum(revenue) AS revenue FROM valid GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily HAVING count(*) > 0
),
filled AS (
  SELECT c.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(28,2)) AS revenue
  FROM cal c LEFT JOIN daily d USING (day)
)"""

DAILY_REVENUE_CALENDAR_SQL = with_valid(_CALENDAR + " SELECT * FROM filled")

RECENT_REVENUE_HISTORY_SQL = with_valid(
    _CALENDAR + " SELECT * FROM filled WHERE day > (SELECT max(day) FROM filled) - 90")

FORECAST_SUMMARY_SQL = with_valid(_CALENDAR + """
, last30 AS (SELECT * FROM filled WHERE day > (SELECT max(day) FROM filled) - 30)
SELECT CAST(sum(revenue) AS DECIMAL(28,2)) AS total,
       arg_min(day, (-revenue, day)) AS best_day, max(revenue) AS best_value,
       arg_min(day, (revenue, day)) AS worst_day, min(revenue) AS worst_value
FROM last30""")

DAILY_REVENUE_BY_CATEGORY_SQL = with_valid("""
, per AS (SELECT p.category, v.sale_date AS day, v.revenue
          FROM valid v JOIN products p USING (product_id)),
daily AS (SELECT category, day, sum(revenue) AS revenue FROM per GROUP BY 1, 2),
cal AS (
  SELECT category, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY category
)
SELECT c.category, c.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM cal c LEFT JOIN daily d USING (category, day)""")
