"""Sales metrics over valid sales and joined sales.

"Joined sales" are valid sales whose customer and product both exist; a sale
line counts as one order. Money is summed as exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions import month_key, strict_iso_date, utc_day, weekday_monday0
from tillcraft.operators.cleaning import latest_rows, rejection_reason
from tillcraft.schemas import TOTAL_MONEY

DEFAULT_CATEGORIES = ["Jacket", "Jeans", "Dress", "Sneakers", "Shirt", "Knitwear",
                      "Accessories", "Activewear"]


def sales_master(valid: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales joined to shopper and product attributes; orphans drop.

    Both dimensions have one row per key. Spark broadcasts a side only when
    its measured size is under the broadcast threshold; otherwise it
    shuffles, and adaptive execution splits the hot guest-account key.
    """
    return (valid.join(shoppers, "customer_id").join(products, "product_id")
            .select("transaction_id", "customer_id", "product_id", "sale_date", "quantity",
                    "unit_paid", "discount", "revenue", "age", "gender", "city", "persona",
                    "category", "style_tag", "base_price"))


def _revenue_sum():
    return F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL_MONEY)


def sales_kpis(master: DataFrame) -> DataFrame:
    """Total revenue, items sold, orders and average order value (one row)."""
    k = master.agg(_revenue_sum().alias("total_revenue"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("items_sold"),
                   F.count("*").alias("orders"))
    return k.select("total_revenue", "items_sold", "orders",
                    F.when(F.col("orders") > 0,
                           F.col("total_revenue").cast("double") / F.col("orders"))
                     .alias("avg_order_value"))


def revenue_by(master: DataFrame, dimension: str, keep_null: bool = False) -> DataFrame:
    """Revenue per value of a dimension, as stored; NULL keys left out by default."""
    src = master if keep_null else master.filter(F.col(dimension).isNotNull())
    return src.groupBy(dimension).agg(_revenue_sum().alias("revenue"))


def ranked_revenue(master: DataFrame, dimension: str, keep_null: bool = False) -> DataFrame:
    """Revenue per dimension value with rank 1 for the highest, ties by value.

    The window runs over the aggregated rows (one per distinct value of a
    dimension attribute), never over the fact table.
    """
    totals = revenue_by(master, dimension, keep_null)
    w = Window.orderBy(F.col("revenue").desc(), F.col(dimension).asc())
    return totals.withColumn("rank", F.row_number().over(w))


def top_by_revenue(master: DataFrame, dimension: str) -> DataFrame:
    """The single non-null value with the most revenue, ties to the smallest."""
    return (revenue_by(master, dimension)
            .orderBy(F.col("revenue").desc(), F.col(dimension).asc()).limit(1))


def found_values(rows: DataFrame, column: str, most: int = 1000) -> list:
    """The values of a column that can become columns; more than ``most`` are refused."""
    found = [r[0] for r in rows.select(column).where(F.col(column).isNotNull()).distinct().limit(most + 1).collect()]
    if len(found) > most:
        raise ValueError(f"{column} has more than {most} values")
    return sorted(found)


def city_demand(master: DataFrame) -> DataFrame:
    """Units per city and category beside what the sizes of both suggest.

    Every city has a row for every category. ``expected`` is the city's units times
    the category's share of all units, and ``index`` 1 means as expected.
    """
    sold = master.filter(F.col("city").isNotNull()).groupBy("city", "category").agg(F.sum("quantity").alias("units"))
    categories = found_values(sold, "category")
    total = sold.select(F.sum("units")).scalar()
    cities = sold.groupBy("city").agg(F.sum("units").alias("_city"))
    kinds = sold.groupBy("category").agg(F.sum("units").alias("_category"))
    all_pairs = cities.withColumn("category", F.explode(F.array(*map(F.lit, categories)).cast("array<string>")))
    expected = F.col("_city").cast("double") * F.col("_category") / total
    return (all_pairs.join(kinds, "category").join(sold, ["city", "category"], "left")
            .select("city", "category", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    expected.alias("expected"), (F.coalesce("units", F.lit(0)) / expected).alias("index")))


def city_category_quantity(master: DataFrame,
                           categories: Sequence[str] | None = DEFAULT_CATEGORIES) -> DataFrame:
    """Units per city (rows) and category (columns); empty cells are NULL.

    One aggregation with a conditional sum per column, so no separate pivot
    pass is needed and cities with only other spellings keep a row. Without
    ``categories`` there is a column for each one that occurs, as stored; where
    names differ in case only, ``spark.sql.caseSensitive`` must be on to use them.
    """
    if categories is None:
        categories = found_values(master.filter(F.col("city").isNotNull()), "category")
    cat, qty = F.col("category"), F.col("quantity")
    return (master.filter(F.col("city").isNotNull()).groupBy("city")
            .agg(*[F.sum(F.when(cat == c, qty)).cast("bigint").alias(c) for c in categories]))


def age_histogram(shoppers: DataFrame, by: str = "persona", bins: int = 20) -> DataFrame:
    """Shopper counts per equal-width age bin and group; bins shared by all groups.

    The range is the global minimum to maximum age (widened by 0.5 each way
    when they are equal); the last bin is closed on the right.
    """
    people = shoppers.filter(F.col("age").isNotNull() & F.col(by).isNotNull())
    stats = people.select(F.struct(F.min("age").cast("double").alias("lo"),
                                   F.max("age").cast("double").alias("hi")).alias("s")).scalar()
    lo = F.when(stats["lo"] == stats["hi"], stats["lo"] - 0.5).otherwise(stats["lo"])
    hi = F.when(stats["lo"] == stats["hi"], stats["hi"] + 0.5).otherwise(stats["hi"])
    binned = (people.withColumn("_lo", lo).withColumn("_hi", hi)
              .withColumn("bin", F.least(F.floor((F.col("age") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1,
                                         F.lit(bins)).cast("int")))
    # Multiplying before dividing keeps whole-number edges exact.
    edge = lambda n: F.col("_lo") + n * (F.col("_hi") - F.col("_lo")) / bins
    return (binned.groupBy(by, "bin")
            .agg(F.count("*").alias("shoppers"),
                 F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
            .select(by, "bin",
                    edge(F.col("bin") - 1).alias("bin_low"),
                    edge(F.col("bin")).alias("bin_high"),
                    "shoppers"))


def monthly_revenue(master: DataFrame) -> DataFrame:
    """Revenue per calendar month (yyyy-MM); months without sales are absent."""
    return (master.groupBy(month_key("sale_date").alias("month"))
            .agg(_revenue_sum().alias("revenue")))


def discount_by_persona(master: DataFrame) -> DataFrame:
    """Sales, mean discount and full-price share per non-null persona."""
    return (master.filter(F.col("persona").isNotNull()).groupBy("persona")
            .agg(F.count("*").alias("sales"),
                 F.avg(F.col("discount").cast("double")).alias("avg_discount"),
                 F.avg(F.when(F.col("discount") == 0, 1.0).otherwise(0.0)).alias("full_price_share")))


def weekday_revenue_share(valid: DataFrame) -> DataFrame:
    """Sales, revenue and share of all revenue per weekday (Monday = 0)."""
    total = valid.select(F.sum("revenue").cast("double")).scalar()
    return (valid.groupBy(weekday_monday0("sale_date").alias("weekday"))
            .agg(F.count("*").alias("sales"), _revenue_sum().alias("revenue"))
            .withColumn("revenue_share", F.col("revenue").cast("double") / total))


def seasonal_category_quantity(master: DataFrame) -> DataFrame:
    """Units and sales per month, non-null city and category."""
    return (master.filter(F.col("city").isNotNull())
            .groupBy(month_key("sale_date").alias("month"), "city", "category")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.count("*").alias("sales")))


def approx_distinct_buyers_by_month(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sales and HyperLogLog++ distinct buyers per month.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    every month well inside a 5% error while each partial sketch stays a
    few kilobytes.
    """
    return (valid.groupBy(month_key("sale_date").alias("month"))
            .agg(F.count("*").alias("sales"),
                 F.approx_count_distinct("customer_id", rsd).alias("buyers")))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table as stored, repeats and nulls included."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_audit(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Paid unit price against list price less discount, exact in decimal."""
    expected = F.round(F.col("base_price") * (F.lit(1) - F.col("discount")), 2).cast("decimal(12,2)")
    return (valid.join(products.select("product_id", "base_price"), "product_id")
            .select("transaction_id", "product_id", "base_price", "discount", "unit_paid",
                    expected.alias("expected_paid"))
            .withColumn("difference",
                        (F.col("unit_paid") - F.col("expected_paid")).cast("decimal(13,2)"))
            .withColumn("matches", F.col("difference") == 0))


def late_arrivals(tx: DataFrame, late_days: int = 2) -> DataFrame:
    """Per sale date of valid sales: sales, sales first seen ``late_days`` or
    more days after the sale (UTC arrival day), and the worst lag.

    The first arrival is taken in the same aggregation that finds each
    sale's latest version, so the feed is shuffled once.
    """
    latest = latest_rows(tx, with_first_seen=True)
    valid = latest.filter(rejection_reason(latest).isNull())
    lag = F.datediff(utc_day("first_loaded_at"), strict_iso_date("date"))
    return (valid.select(strict_iso_date("date").alias("sale_date"), lag.alias("lag_days"))
            .groupBy("sale_date")
            .agg(F.count("*").alias("sales"),
                 F.count_if(F.col("lag_days") >= late_days).alias("late_sales"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))
