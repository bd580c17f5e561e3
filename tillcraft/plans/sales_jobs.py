"""Sales metric jobs over joined sales (valid sales of known shoppers and products)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcraft.operators import sales
from tillcraft.plans.cleaning_jobs import table_counts
from tillcraft.plans.common import joined_sales, table, valid_sales
from tillcraft.plans.oracle_base import with_joined, with_valid
from tillcraft.session import new_run_dir, saved


def sales_master(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales with shopper and product attributes; orphans drop."""
    return joined_sales(spark, root)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, items sold, orders and average order value."""
    return sales.sales_kpis(joined_sales(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category as stored, ranked highest first."""
    return sales.ranked_revenue(joined_sales(spark, root), "category", keep_null=True)


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per non-null city as stored, ranked highest first."""
    return sales.ranked_revenue(joined_sales(spark, root), "city")


def revenue_by_persona(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per non-null persona, ranked highest first."""
    return sales.ranked_revenue(joined_sales(spark, root), "persona")


def top_city(spark: SparkSession, root: str) -> DataFrame:
    """The city with the most revenue."""
    return sales.top_by_revenue(joined_sales(spark, root), "city")


def top_persona(spark: SparkSession, root: str) -> DataFrame:
    """The persona with the most revenue."""
    return sales.top_by_revenue(joined_sales(spark, root), "persona")


def city_category_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Units per city and category as a matrix."""
    return sales.city_category_quantity(joined_sales(spark, root))


def city_demand_index(spark: SparkSession, root: str) -> DataFrame:
    """What each city buys against what its size suggests, for every category found.

    Also writes the units as a matrix with one column per category as stored.
    """
    master = saved(joined_sales(spark, root).select("city", "category", "quantity"), "city_demand_sales")
    # Categories may differ in case only.
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        saved(sales.city_category_quantity(master, None), "city_demand_matrix")
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
    return sales.city_demand(master)


def age_histogram_by_persona(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers per persona and one of twenty shared age bins."""
    return sales.age_histogram(table(spark, root, "shoppers"))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month."""
    return sales.monthly_revenue(joined_sales(spark, root))


def discount_by_persona(spark: SparkSession, root: str) -> DataFrame:
    """Sales, mean discount and full-price share per persona."""
    return sales.discount_by_persona(joined_sales(spark, root))


def weekday_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue and revenue share per weekday."""
    return sales.weekday_revenue_share(valid_sales(spark, root))


def seasonal_category_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Units and sales per month, city and category."""
    return sales.seasonal_category_quantity(joined_sales(spark, root))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact sales and estimated distinct buyers per month."""
    return sales.approx_distinct_buyers_by_month(valid_sales(spark, root))


def price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Paid unit price against list price less discount."""
    return sales.price_audit(valid_sales(spark, root), table(spark, root, "products"))


def _report(master: DataFrame) -> DataFrame:
    kpis = sales.sales_kpis(master)
    city = sales.top_by_revenue(master, "city").select("city").scalar()
    persona = sales.top_by_revenue(master, "persona").select("persona").scalar()
    return kpis.withColumn("top_city", city).withColumn("top_persona", persona)


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory report: headline figures plus the supporting tables.

    Joined sales are materialised once in the run folder, then the
    category, city-by-category, monthly and age tables and raw table counts
    are written beside the one-row headline.
    """
    out = new_run_dir(spark, "eda_report")
    joined_sales(spark, root).write.parquet(f"{out}/_joined_sales")
    master = spark.read.parquet(f"{out}/_joined_sales")
    table_counts(spark, root).write.parquet(f"{out}/table_counts")
    sales.ranked_revenue(master, "category", keep_null=True).write.parquet(f"{out}/revenue_by_category")
    sales.city_category_quantity(master).write.parquet(f"{out}/city_category_quantity")
    sales.age_histogram(table(spark, root, "shoppers")).write.parquet(f"{out}/age_histogram_by_persona")
    sales.monthly_revenue(master).write.parquet(f"{out}/monthly_revenue")
    return _report(master).select("total_revenue", "items_sold", "orders", "avg_order_value",
                                  "top_city", "top_persona")


def business_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview page: revenue, orders, average order value and top city.

    The page charts (revenue by category and by month) are written beside it.
    """
    out = new_run_dir(spark, "business_overview")
    joined_sales(spark, root).write.parquet(f"{out}/_joined_sales")
    master = spark.read.parquet(f"{out}/_joined_sales")
    sales.ranked_revenue(master, "category", keep_null=True).write.parquet(f"{out}/revenue_by_category")
    sales.monthly_revenue(master).write.parquet(f"{out}/monthly_revenue")
    return _report(master).select("total_revenue", "orders", "avg_order_value", "top_city")


# DuckDB statements computing the same results as the jobs above.
SALES_MASTER_SQL = with_joined("SELECT * FROM master")

SALES_KPIS_SQL = with_joined("""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items_sold,
       count(*) AS orders,
       CASE WHEN count(*) > 0 THEN CAST(sum(revenue) AS DOUBLE) / count(*) END AS avg_order_value
FROM master""")


def _ranked_sql(dim: str, keep_null: bool = False) -> str:
    where = "" if keep_null else f"WHERE {dim} IS NOT NULL"
    return with_joined(f"""
SELECT {dim}, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY sum(revenue) DESC, {dim} ASC) AS INTEGER) AS rank
FROM master {where} GROUP BY {dim}""")


def _top_sql(dim: str) -> str:
    return with_joined(f"""
SELECT {dim}, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM master WHERE {dim} IS NOT NULL GROUP BY {dim}
ORDER BY sum(revenue) DESC, {dim} ASC LIMIT 1""")


REVENUE_BY_CATEGORY_SQL = _ranked_sql("category", keep_null=True)
REVENUE_BY_CITY_SQL = _ranked_sql("city")
REVENUE_BY_PERSONA_SQL = _ranked_sql("persona")
TOP_CITY_SQL = _top_sql("city")
TOP_PERSONA_SQL = _top_sql("persona")

CITY_CATEGORY_QUANTITY_SQL = with_joined("SELECT city, " + ", ".join(
    f"CAST(sum(quantity) FILTER (WHERE category = '{c}') AS BIGINT) AS {c}"
    for c in sales.DEFAULT_CATEGORIES) + " FROM master WHERE city IS NOT NULL GROUP BY city")

AGE_HISTOGRAM_BY_PERSONA_SQL = """
WITH people AS (SELECT age, persona FROM shoppers WHERE age IS NOT NULL AND persona IS NOT NULL),
range_ AS (
  SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END::DOUBLE AS lo,
         CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END::DOUBLE AS hi
  FROM people
),
binned AS (
  SELECT persona, lo, hi,
         CAST(least(floor((age - lo) * 20 / (hi - lo)) + 1, 20) AS INTEGER) AS bin
  FROM people, range_
)
SELECT persona, bin, any_value(lo) + (bin - 1) * (any_value(hi) - any_value(lo)) / 20 AS bin_low,
       any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 20 AS bin_high,
       count(*) AS shoppers
FROM binned GROUP BY persona, bin
"""

MONTHLY_REVENUE_SQL = with_joined("""
SELECT strftime(sale_date, '%Y-%m') AS month, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM master GROUP BY 1""")

DISCOUNT_BY_PERSONA_SQL = with_joined("""
SELECT persona, count(*) AS sales, avg(CAST(discount AS DOUBLE)) AS avg_discount,
       avg(CASE WHEN discount = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS full_price_share
FROM master WHERE persona IS NOT NULL GROUP BY persona""")

WEEKDAY_REVENUE_SHARE_SQL = with_valid("""
SELECT CAST((dayofweek(sale_date) + 6) % 7 AS INTEGER) AS weekday, count(*) AS sales,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(revenue) AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM valid) AS revenue_share
FROM valid GROUP BY 1""")

SEASONAL_CATEGORY_QUANTITY_SQL = with_joined("""
SELECT strftime(sale_date, '%Y-%m') AS month, city, category,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS sales
FROM master WHERE city IS NOT NULL GROUP BY 1, 2, 3""")

PRICE_AUDIT_SQL = with_valid("""
, audit AS (
  SELECT v.transaction_id, v.product_id, p.base_price, v.discount, v.unit_paid,
         CAST(round(p.base_price * (1 - v.discount), 2) AS DECIMAL(12,2)) AS expected_paid
  FROM valid v JOIN products p USING (product_id)
)
SELECT *, CAST(unit_paid - expected_paid AS DECIMAL(13,2)) AS difference,
       unit_paid - expected_paid = 0 AS matches
FROM audit""")

_HEADLINE = """
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue,
       {items}count(*) AS orders,
       CASE WHEN count(*) > 0 THEN CAST(sum(revenue) AS DOUBLE) / count(*) END AS avg_order_value,
       (SELECT city FROM master WHERE city IS NOT NULL GROUP BY city
        ORDER BY sum(revenue) DESC, city LIMIT 1) AS top_city{persona}
FROM master"""

EDA_REPORT_SQL = with_joined(_HEADLINE.format(
    items="CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items_sold,\n       ",
    persona=""",
       (SELECT persona FROM master WHERE persona IS NOT NULL GROUP BY persona
        ORDER BY sum(revenue) DESC, persona LIMIT 1) AS top_persona"""))

BUSINESS_OVERVIEW_SQL = with_joined(_HEADLINE.format(items="", persona=""))

CITY_DEMAND_INDEX_SQL = with_joined("""
, sold AS (SELECT city, category, sum(quantity) AS units FROM master WHERE city IS NOT NULL GROUP BY ALL),
cities AS (SELECT city, sum(units) AS c FROM sold GROUP BY 1),
kinds AS (SELECT category, sum(units) AS k FROM sold GROUP BY 1)
SELECT city, category, CAST(coalesce(units, 0) AS BIGINT) AS units,
       c::DOUBLE * k / (SELECT sum(units) FROM sold) AS expected,
       coalesce(units, 0) / (c::DOUBLE * k / (SELECT sum(units) FROM sold)) AS index
FROM cities CROSS JOIN kinds LEFT JOIN sold USING (city, category)""")
