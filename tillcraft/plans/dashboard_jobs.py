"""All pages of the sales dashboard in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators.cleaning import clean_transactions
from tillcraft.plans import basket_jobs, sales_jobs, segment_jobs
from tillcraft.plans.oracle_base import with_joined
from tillcraft.session import new_run_dir
from tillcraft.sources import find_tables, read_table, table_path

# Each page table with its job and the column whose sum is its control total.
PAGES = [
    ("business_overview", sales_jobs.business_overview, "total_revenue"),
    ("revenue_by_category", sales_jobs.revenue_by_category, "revenue"),
    ("monthly_revenue", sales_jobs.monthly_revenue, "revenue"),
    ("sold_item_catalog", basket_jobs.sold_item_catalog, None),
    ("recommend_for_items", basket_jobs.recommend_for_items, "customers"),
    ("segment_customers_dashboard", segment_jobs.segment_customers_dashboard, "monetary"),
]


def refresh_dashboard(spark: SparkSession, roots: str | Sequence[str]) -> DataFrame:
    """Load the retail tables from ordered roots and write the tables of every page.

    A table is taken from the first root that holds it, as Parquet or headed CSV.
    If one is missing everywhere, the error names all such tables and nothing is
    written. Damaged CSV records go to quarantine and count nowhere. Returns per
    page table its ``rows`` and control ``total``; the first three totals must agree.
    """
    roots = [roots] if isinstance(roots, str) else list(roots)
    found = find_tables(spark, roots, ["shoppers", "products", "transactions"])
    out = new_run_dir(spark, "dashboard")
    for name, path in found.items():
        rows = read_table(spark, path.rsplit("/", 1)[0], name)
        # Sales are cleaned here once; every page reads the valid ones.
        name, rows = ("valid_sales", clean_transactions(rows)) if name == "transactions" else (name, rows)
        rows.write.parquet(table_path(f"{out}/tables", name))
    report = None
    for name, job, column in PAGES:
        job(spark, f"{out}/tables").write.parquet(f"{out}/pages/{name}")
        total = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None)
        row = spark.read.parquet(f"{out}/pages/{name}").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows"), total.cast("decimal(28,2)").alias("total"))
        report = row if report is None else report.unionByName(row)
    return report


# DuckDB statement for the totals that come from joined sales alone.
REVENUE_PAGES_SQL = with_joined("""
SELECT t.table_name, t.rows, (SELECT coalesce(sum(revenue), 0) FROM master)::DECIMAL(28,2) AS total
FROM (SELECT 'business_overview' AS table_name, 1 AS rows
      UNION ALL SELECT 'revenue_by_category', count(DISTINCT coalesce(category, '')) FROM master
      UNION ALL SELECT 'monthly_revenue', count(DISTINCT strftime(sale_date, '%Y-%m')) FROM master) t
""")
