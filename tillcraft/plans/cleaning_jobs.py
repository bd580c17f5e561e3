"""Jobs over the raw sales feed: cleaning, loading, dedup and feed reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tillcraft.operators import cleaning, sales
from tillcraft.operators.integrity import reference_report
from tillcraft.plans.common import table
from tillcraft.plans.oracle_base import VALID_SALES_CTE, with_valid
from tillcraft.session import new_run_dir
from tillcraft.sources import find_tables, read_table


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean the sales feed: latest version per sale, validated, with revenue.

    Writes the valid sales and the quarantined latest rows (with the first
    failed rule) to a fresh run folder and returns the written valid sales.
    """
    tx = table(spark, root, "transactions")
    # Both outputs come from one dedup pass; a lost executor recomputes
    # only its own partitions.
    checked = cleaning.with_rejection_reason(cleaning.latest_rows(tx)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = new_run_dir(spark, "clean_transactions")
        cleaning.to_clean_sale(checked.filter(F.col("reason").isNull())) \
            .write.parquet(f"{out}/valid_sales")
        checked.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out}/valid_sales")


def revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the monthly revenue reported at each month's end changed from report to report."""
    return cleaning.revenue_revisions(table(spark, root, "transactions"))


def transaction_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected sales per first failed validation rule."""
    return cleaning.transaction_rejections(table(spark, root, "transactions"))


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Latest raw version of each sale with copy and version counts."""
    return cleaning.dedup_transactions(table(spark, root, "transactions"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date: sales, late sales (two days or more) and the worst lag."""
    return sales.late_arrivals(table(spark, root, "transactions"))


def load_retail_tables(spark: SparkSession, root: str | Sequence[str]) -> DataFrame:
    """Dashboard load from ordered roots: find, clean, write, cache and count.

    Each table comes from the first root holding it; if any is missing the
    job fails before writing, naming all missing tables. Clean shoppers,
    products and valid sales are written, with quarantined sales. They stay
    cached for the pages that follow, as the views ``retail_shoppers``,
    ``retail_products`` and ``retail_transactions``.
    """
    roots = [root] if isinstance(root, str) else list(root)
    names = ["shoppers", "products", "transactions"]
    found = find_tables(spark, roots, names)
    loaded = {n: read_table(spark, p.rsplit("/", 1)[0], n) for n, p in found.items()}
    tx = loaded["transactions"]
    latest = cleaning.with_rejection_reason(cleaning.latest_rows(tx))
    out = new_run_dir(spark, "load_retail_tables")
    latest.write.parquet(f"{out}/_latest")
    checked = spark.read.parquet(f"{out}/_latest")
    valid = cleaning.to_clean_sale(checked.filter(F.col("reason").isNull()))
    valid.write.parquet(f"{out}/transactions")
    checked.filter(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    for n in ("shoppers", "products"):
        loaded[n].write.parquet(f"{out}/{n}")
    kept = {n: spark.read.parquet(f"{out}/{n}").cache() for n in names}
    for n, rows in kept.items():
        rows.createOrReplaceTempView(f"retail_{n}")
    rows = []
    for n in ("shoppers", "products"):
        rows.append(loaded[n].select(
            F.lit(n).alias("table_name"), F.count("*").alias("rows_read"))
            .withColumn("rows_kept", kept[n].select(F.count("*")).scalar())
            .withColumn("rows_superseded", F.lit(0).cast("bigint"))
            .withColumn("rows_quarantined", F.lit(0).cast("bigint")))
    ids = checked.agg(F.count("*").alias("ids"),
                      F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"))
    read = tx.select(F.count("*")).scalar()
    rows.append(ids.select(F.lit("transactions").alias("table_name"), read.alias("rows_read"),
                           kept["transactions"].select(F.count("*")).scalar().alias("rows_kept"),
                           (read - F.col("ids")).alias("rows_superseded"), "rows_quarantined"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw retail table as stored."""
    names = ["shoppers", "products", "transactions", "reviews"]
    return sales.table_counts({n: table(spark, root, n) for n in names})


def referential_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Null and dangling references between the raw tables, with quarantine."""
    report, broken = reference_report(table(spark, root, "transactions"),
                                      table(spark, root, "reviews"),
                                      table(spark, root, "shoppers"),
                                      table(spark, root, "products"))
    out = new_run_dir(spark, "referential_integrity_check")
    broken.write.partitionBy("reference").parquet(f"{out}/quarantine")
    return report



# DuckDB statements computing the same results as the jobs above.
CLEAN_TRANSACTIONS_SQL = with_valid("SELECT * FROM valid")

TRANSACTION_REJECTIONS_SQL = with_valid(
    "SELECT reason, count(*) AS sales FROM checked WHERE reason IS NOT NULL GROUP BY reason")

DEDUP_TRANSACTIONS_SQL = """
WITH versions AS (
  SELECT transaction_id, loaded_at, count(*) AS n,
         any_value(customer_id) AS customer_id, any_value(product_id) AS product_id,
         any_value(date) AS date, any_value(time) AS time, any_value(quantity) AS quantity,
         any_value(total_amount_paid) AS total_amount_paid,
         any_value(discount_applied) AS discount_applied
  FROM transactions GROUP BY transaction_id, loaded_at
)
SELECT transaction_id, customer_id, product_id, date, time, quantity, total_amount_paid,
       discount_applied, loaded_at,
       sum(n) OVER (PARTITION BY transaction_id)::BIGINT AS copies,
       count(*) OVER (PARTITION BY transaction_id) AS versions
FROM versions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
"""

LATE_ARRIVAL_REPORT_SQL = with_valid("""
, first_seen AS (
  SELECT transaction_id, min(loaded_at) AS first_loaded_at FROM transactions GROUP BY 1
), lags AS (
  SELECT v.sale_date,
         CAST(date_diff('day', v.sale_date,
              CAST(timezone('UTC', f.first_loaded_at) AS DATE)) AS INTEGER) AS lag_days
  FROM valid v JOIN first_seen f USING (transaction_id)
)
SELECT sale_date, count(*) AS sales, count(*) FILTER (WHERE lag_days >= 2) AS late_sales,
       max(lag_days) AS max_lag_days
FROM lags GROUP BY sale_date""")

TABLE_COUNTS_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS rows FROM shoppers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'reviews', count(*) FROM reviews
"""

LOAD_RETAIL_TABLES_SQL = with_valid("""
SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read,
       (SELECT count(*) FROM shoppers) AS rows_kept, 0::BIGINT AS rows_superseded,
       0::BIGINT AS rows_quarantined
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM products), 0, 0
UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions),
       (SELECT count(*) FROM valid),
       (SELECT count(*) FROM transactions) - (SELECT count(*) FROM latest),
       (SELECT count(*) FROM checked WHERE reason IS NOT NULL)""")

REFERENTIAL_INTEGRITY_CHECK_SQL = """
WITH checks AS (
  SELECT 'transactions.customer_id' AS reference,
         CASE WHEN t.customer_id IS NULL THEN 'null'
              WHEN NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = t.customer_id)
              THEN 'missing' ELSE 'matched' END AS status
  FROM transactions t
  UNION ALL
  SELECT 'transactions.product_id',
         CASE WHEN t.product_id IS NULL THEN 'null'
              WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.product_id)
              THEN 'missing' ELSE 'matched' END
  FROM transactions t
  UNION ALL
  SELECT 'reviews.transaction_id',
         CASE WHEN r.transaction_id IS NULL THEN 'null'
              WHEN NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = r.transaction_id)
              THEN 'missing' ELSE 'matched' END
  FROM reviews r
  UNION ALL
  SELECT 'reviews.product_id',
         CASE WHEN r.product_id IS NULL THEN 'null'
              WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
              THEN 'missing' ELSE 'matched' END
  FROM reviews r
  UNION ALL
  SELECT 'reviews.product_id->transactions.product_id',
         CASE WHEN r.product_id IS NULL THEN 'null'
              WHEN NOT EXISTS (SELECT 1 FROM transactions t
                               WHERE t.transaction_id = r.transaction_id
                                 AND t.product_id = r.product_id)
              THEN 'missing' ELSE 'matched' END
  FROM reviews r
)
SELECT reference, count(*) AS rows,
       count(*) FILTER (WHERE status = 'null') AS null_refs,
       count(*) FILTER (WHERE status = 'missing') AS missing,
       count(*) FILTER (WHERE status = 'matched') AS matched
FROM checks GROUP BY reference
"""

DAILY_SALES_SQL = with_valid("""
SELECT sale_date, count(*) AS sales, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM valid GROUP BY sale_date""")


# Every report from scratch: the valid sales among the rows loaded up to its month.
REVENUE_REVISIONS_SQL = "WITH months AS (SELECT DISTINCT strftime(loaded_at, '%Y-%m') AS report FROM transactions WHERE loaded_at IS NOT NULL), " + (
    VALID_SALES_CTE
    .replace("SELECT * FROM transactions", "SELECT t.*, m.report FROM transactions t JOIN months m ON strftime(t.loaded_at, '%Y-%m') <= m.report")
    .replace("PARTITION BY transaction_id", "PARTITION BY report, transaction_id")
    .replace("SELECT transaction_id, customer_id", "SELECT report, transaction_id, customer_id")) + """
, numbered AS (SELECT report, lag(report) OVER (ORDER BY report) AS previous FROM months),
marked AS (
  SELECT v.report, n.previous, strftime(v.sale_date, '%Y-%m') AS month, v.revenue, p.transaction_id IS NULL AS is_new
  FROM valid v JOIN numbered n USING (report)
  LEFT JOIN valid p ON p.report = n.previous AND p.transaction_id = v.transaction_id
),
totals AS (
  SELECT report, previous, month, count(*) AS sales, sum(revenue) AS revenue,
         coalesce(sum(revenue) FILTER (is_new), 0) AS from_new
  FROM marked GROUP BY ALL
)
SELECT t.report AS report_month, t.month, t.sales, CAST(t.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(t.from_new AS DECIMAL(28,2)) AS from_new,
       CAST(t.revenue - coalesce(p.revenue, 0) - t.from_new AS DECIMAL(28,2)) AS from_restated
FROM totals t LEFT JOIN totals p ON p.report = t.previous AND p.month = t.month"""
