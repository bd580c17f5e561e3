"""The sales stream: results between epochs, across a restart, and for late changes."""

import datetime as dt
import decimal

import pytest
from tillcraft.streaming import customers


def _row(sale, day, quantity, arrived, customer=1, product=2, month=3):
    """A made-up sale line."""
    return (sale, customer, product, day, "10:00:00", quantity, decimal.Decimal("5.00"), "0%", dt.datetime(2025, month, arrived))


def cleaning_sql():
    from tillcraft.plans.cleaning_jobs import DAILY_SALES_SQL
    return DAILY_SALES_SQL


def test_pair_changes_from_baskets(spark):
    """Made-up baskets: one is new, one loses an item and gets it back, one was there before."""
    sold = spark.createDataFrame([(1, "a", "2025-03", 1), (1, "b", "2025-04", 2), (2, "a", "2025-03", -1), (2, "a", "2025-05", 1),
                                  (3, "c", "2025-03", 1)], "customer_id long, item string, month string, sales long")
    held = spark.createDataFrame([(2, [("a", "", "~", 1), ("b", "", "~", 1), ("c", "", "2025-01", 0)], 0), (3, [("c", "", "~", 4), ("a", "", "~", 1)], 0)],
                                 customers.basket_table(spark, "unused").schema)
    spans = customers.basket_spans(sold, held)
    assert {tuple(r) for r in customers.changed_pairs(spans).collect()} == {
        ("2025-04", "a", "b", 1), ("2025-03", "a", "b", -1), ("2025-05", "a", "b", 1)}
    assert {(s.item, s.sales) for r in spans.where("customer_id = 3").collect() for s in r.spans} == {("a", 1), ("c", 5)}
