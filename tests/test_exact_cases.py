"""Hand-written answers for cases where rounding, late data or bad lines mattered."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillcraft.operators import sales, sampling
from tillcraft.schemas import TRANSACTIONS
from tillcraft.sources.csv import ingest_csv
from tillcraft.streaming import merge


def test_sample_size_rounds_exact_halves_up(spark):
    assert sampling.sample_exact(spark.range(90).withColumnRenamed("id", "k"), "k", 1, 0.35).count() == 32


def test_ages_on_a_bin_edge_open_the_next_bin(spark):
    ages = spark.createDataFrame([(a, "p") for a in (0, 33, 44)], "age int, persona string")
    rows = {r.bin: (r.bin_low, r.bin_high) for r in sales.age_histogram(ages).collect()}
    assert set(rows) == {1, 16, 20}
    assert rows[16][0] == 33.0 and rows[20][1] == 44.0


def test_day_that_arrives_in_two_parts_is_merged_whole(spark, tmp_path):
    rows = [(i, 1, 1, "2025-03-01", "10:00:00", 1, None, "0%", f"2025-03-01 0{i}:00:00") for i in range(1, 7)]
    names = TRANSACTIONS.fieldNames()
    frame = spark.createDataFrame(rows, "a long, b long, c long, d string, e string, f int, g decimal(12,2), h string, i string") \
        .toDF(*names).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    target = str(tmp_path / "target")
    assert merge.merge_batches(spark, frame.where("transaction_id % 2 = 0"), target) == 1
    assert merge.merge_batches(spark, frame, target) == 1
    assert merge.merge_batches(spark, frame, target) == 0
    assert merge.merged_latest(spark, target).count() == 6


def test_unclosed_quote_costs_only_its_own_line(spark, tmp_path):
    # Made-up lines; the second has a quote that never closes.
    (tmp_path / "part.csv").write_text('a,b\n1,x\n2,"y\n3,z\n4,w\n')
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    rows, _ = ingest_csv(spark, str(tmp_path), schema)
    assert {1, 3, 4} <= {r.a for r in rows.collect()}
