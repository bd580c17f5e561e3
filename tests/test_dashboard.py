"""The dashboard run: pages from CSV roots equal those from the tables, and totals agree."""

import os

import pytest

from tests.helpers import assert_same_rows, data_dir, duck
from tillcraft.plans import cleaning_jobs, dashboard_jobs
from tillcraft.sources import MissingTablesError, read_table, write_csv_table


def test_dashboard_from_csv_roots_equals_the_tables(spark, tmp_path):
    root = data_dir("odd")
    for folder, name in (("a", "products"), ("b", "shoppers"), ("b", "products"), ("b", "transactions")):
        write_csv_table(read_table(spark, root, name), f"{tmp_path}/{folder}/{name}.csv")
    # A made-up record that does not fit; it counts nowhere.
    (tmp_path / "b" / "transactions.csv" / "more.csv").write_text("header\n1,2,3\n")
    got = dashboard_jobs.refresh_dashboard(spark, [f"{tmp_path}/a", f"{tmp_path}/b"])
    rows = {r.table_name: (r.rows, r.total) for r in got.collect()}
    assert rows == {r.table_name: (r.rows, r.total) for r in dashboard_jobs.refresh_dashboard(spark, root).collect()}
    assert len({rows[n][1] for n in ("business_overview", "revenue_by_category", "monthly_revenue")}) == 1
    revenue = got.where("table_name in ('business_overview', 'revenue_by_category', 'monthly_revenue')")
    assert_same_rows(revenue, duck(root), dashboard_jobs.REVENUE_PAGES_SQL)


def test_missing_tables_are_named_and_nothing_is_written(spark, tmp_path):
    write_csv_table(read_table(spark, data_dir("odd"), "products"), f"{tmp_path}/products.csv")
    before = set(os.listdir(tmp_path))
    with pytest.raises(MissingTablesError) as info:
        dashboard_jobs.refresh_dashboard(spark, str(tmp_path))
    assert info.value.missing == ["shoppers", "transactions"] and set(os.listdir(tmp_path)) == before


def test_loaded_csv_tables_stay_at_hand(spark, tmp_path):
    root = data_dir("odd")
    for name in ("shoppers", "products", "transactions"):
        write_csv_table(read_table(spark, root, name), f"{tmp_path}/{name}.csv")
    assert_same_rows(cleaning_jobs.load_retail_tables(spark, str(tmp_path)), duck(root), cleaning_jobs.LOAD_RETAIL_TABLES_SQL)
    assert spark.catalog.isCached("retail_transactions")
    assert spark.table("retail_transactions").count() == cleaning_jobs.clean_transactions(spark, root).count()
