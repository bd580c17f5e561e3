"""CSV round trips, quarantine of malformed lines, and the restartable merge."""

import tempfile

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tillcraft.operators import cleaning
from tillcraft.plans import sales_jobs
from tillcraft.schemas import REVIEWS, TRANSACTIONS
from tillcraft.sources import MissingTablesError, find_tables, ingest_csv, read_csv_table, read_table, write_csv_table
from tillcraft.streaming import merge


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_every_value(spark):
    root = data_dir("odd")
    out = _fresh()
    for name, schema in (("reviews", REVIEWS), ("transactions", TRANSACTIONS)):
        df = read_table(spark, root, name)
        write_csv_table(df, f"{out}/{name}")
        back = read_csv_table(spark, f"{out}/{name}", schema)
        assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0
    reviews = read_table(spark, root, "reviews")
    assert reviews.filter(F.col("review_text") == "").count() > 0
    assert reviews.filter(F.col("review_text").isNull()).count() > 0


def test_jobs_give_the_same_rows_from_csv_tables(spark):
    root, out = data_dir("odd"), _fresh()
    for name in ("shoppers", "products", "transactions"):
        write_csv_table(read_table(spark, root, name), f"{out}/{name}.csv")
    rows = sales_jobs.revenue_by_category(spark, out).collect()
    assert rows and rows == sales_jobs.revenue_by_category(spark, root).collect()


def test_overwrite_replaces_earlier_export(spark):
    out = _fresh() + "/t"
    write_csv_table(spark.createDataFrame([(1, "a")], "x long, y string"), out)
    write_csv_table(spark.createDataFrame([(2, "b")], "x long, y string"), out, overwrite=True)
    assert [tuple(r) for r in read_csv_table(spark, out, spark.createDataFrame([], "x long, y string").schema).collect()] == [(2, "b")]


def test_ingest_quarantines_exactly_the_bad_lines(spark):
    out = _fresh()
    tx = read_table(spark, data_dir("sf0.001"), "transactions")
    write_csv_table(tx, f"{out}/feed/good")
    # Malformed lines made up for the test.
    bad = ["transaction_id,customer_id,product_id,date,time,quantity,total_amount_paid,discount_applied,loaded_at",
           "1,2,3", "x,2,3,2025-01-01,08:00:00,1,1.00,0%,2025-01-01T00:00:00.000000Z"]
    spark.createDataFrame([(b,) for b in bad], "value string").coalesce(1).write.text(f"{out}/feed/bad")
    rows, quarantine = ingest_csv(spark, f"{out}/feed", TRANSACTIONS)
    assert tx.exceptAll(rows).count() == 0 and rows.exceptAll(tx).count() == 0
    assert sorted(r.line for r in quarantine.collect()) == sorted(bad[1:])


def test_find_tables_reports_all_missing_at_once(spark):
    try:
        find_tables(spark, [_fresh(), data_dir("odd")], ["shoppers", "nope_a", "nope_b"])
    except MissingTablesError as e:
        assert e.missing == ["nope_a", "nope_b"]
    else:
        raise AssertionError("expected MissingTablesError")


def test_merge_is_restartable_and_replay_is_noop(spark):
    root = data_dir("odd")
    tx = read_table(spark, root, "transactions")
    expected = cleaning.clean_transactions(tx)
    target = _fresh() + "/target"
    merged = merge.merge_batches(spark, tx, target, days_per_commit=40, stop_after_commits=3)
    assert merged > 0
    merge.merge_batches(spark, tx, target, days_per_commit=40)
    first, _ = merge.merged_target(spark, target)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    assert merge.merge_batches(spark, tx, target) == 0
    again, _ = merge.merged_target(spark, target)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
