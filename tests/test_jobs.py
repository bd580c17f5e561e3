"""Job behaviours: missing tables, required references, estimate accuracy."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tillcraft.functions import month_key
from tillcraft.operators.integrity import BrokenReferenceError, reference_report
from tillcraft.plans import cleaning_jobs, sales_jobs
from tillcraft.plans.common import valid_sales
from tillcraft.sources import MissingTablesError, read_table


def test_load_fails_before_writing_and_names_all_missing(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(MissingTablesError) as info:
        cleaning_jobs.load_retail_tables(spark, [empty])
    assert info.value.missing == ["shoppers", "products", "transactions"]


def test_load_takes_each_table_from_the_first_root_holding_it(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {r.table_name: r for r in
            cleaning_jobs.load_retail_tables(spark, [empty, data_dir("odd")]).collect()}
    t = rows["transactions"]
    assert t.rows_read == t.rows_kept + t.rows_superseded + t.rows_quarantined
    assert rows["shoppers"].rows_superseded == 0 and rows["products"].rows_quarantined == 0


def test_required_reference_with_missing_keys_fails(spark):
    root = data_dir("odd")
    tables = [read_table(spark, root, n) for n in ("transactions", "reviews", "shoppers", "products")]
    with pytest.raises(BrokenReferenceError):
        reference_report(*tables, required=["transactions.customer_id"])


def test_distinct_buyer_estimate_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {r.month: r.buyers for r in sales_jobs.approx_distinct_buyers_by_month(spark, root).collect()}
    exact = {r.month: r.n for r in valid_sales(spark, root)
             .groupBy(month_key("sale_date").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_references_are_checked_once_per_key(spark):
    """A made-up guest account with many sales, and keys that match nothing."""
    tx = spark.createDataFrame([(i, 1, 5) for i in range(50)] + [(50, 2, None), (51, None, 6), (52, 2, 5)],
                               "transaction_id long, customer_id long, product_id long")
    reviews = spark.createDataFrame([(1, 0, 5), (2, 0, 6), (3, 99, 5), (4, None, 5), (5, 1, None)],
                                    "review_id long, transaction_id long, product_id long")
    shoppers, products = spark.createDataFrame([(1,)], "customer_id long"), spark.createDataFrame([(5,)], "product_id long")
    report, broken = reference_report(tx, reviews, shoppers, products)
    assert {tuple(r) for r in report.collect()} == {
        ("transactions.customer_id", 53, 1, 2, 50), ("transactions.product_id", 53, 1, 1, 51),
        ("reviews.transaction_id", 5, 1, 1, 3), ("reviews.product_id", 5, 1, 1, 3),
        ("reviews.product_id->transactions.product_id", 5, 1, 3, 1)}
    found = {(r.reference, r.status, json.loads(r.row).get("review_id")) for r in broken.collect() if r.reference.startswith("reviews.product_id->")}
    assert found == {(r, s, i) for r in ["reviews.product_id->transactions.product_id"] for s, i in
                     [("missing", 2), ("missing", 3), ("missing", 4), ("null", 5)]}
    # The sales themselves are neither sorted nor moved to be matched.
    plan = broken._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
