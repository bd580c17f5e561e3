"""Seeded draws: reproducible under any partitioning and close to their targets."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillcraft.functions import hashed_uniform
from tillcraft.operators import sampling as sm
from tillcraft.operators.frequent import frequent_values


def _bound(p, n):
    return 4 * math.sqrt(p * (1 - p) / n)


def test_uniform_is_partition_independent_and_uniform(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = sm.with_uniform(df, "k", 42, "s", 18, 69)
    b = sm.with_uniform(df.repartition(13), "k", 42, "s", 18, 69)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.value: r["count"] for r in a.groupBy("value").count().collect()}
    assert set(counts) == set(range(18, 70))
    p = 1 / 52
    for c in counts.values():
        assert abs(c / 20000 - p) <= _bound(p, 20000)
    other = sm.with_uniform(df, "k", 42, "t", 18, 69)
    assert a.join(other, "k").filter(a.value == other.value).count() < 20000 * 0.05


def test_weighted_choice_frequencies(spark):
    df = spark.range(0, 30000).withColumnRenamed("id", "k")
    out = sm.with_choice(df, "k", 1, "g", ["Male", "Female", "Other", "None"], [0.48, 0.48, 0.04, 0])
    counts = {r.value: r["count"] for r in out.groupBy("value").count().collect()}
    assert "None" not in counts
    for v, p in (("Male", 0.48), ("Female", 0.48), ("Other", 0.04)):
        assert abs(counts[v] / 30000 - p) <= _bound(p, 30000)


def test_weighted_dates_prefer_weekends(spark):
    df = spark.range(0, 40000).withColumnRenamed("id", "k")
    out = sm.with_weighted_date(df, "k", 42, "d", dt.date(2025, 1, 1), 366, 0.7)
    stats = out.agg(F.min("sale_date"), F.max("sale_date"),
                    F.avg(F.when(F.weekday("sale_date") >= 5, 1.0).otherwise(0.0))).collect()[0]
    assert stats[0] >= dt.date(2025, 1, 1) and stats[1] <= dt.date(2026, 1, 1)
    weekend_days = sum(1 for i in range(366) if (dt.date(2025, 1, 1) + dt.timedelta(i)).weekday() >= 5)
    p = weekend_days / (weekend_days + 0.7 * (366 - weekend_days))
    assert abs(stats[2] - p) <= _bound(p, 40000)


def test_dense_ids_are_gapless_under_any_partitioning(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 100003)
    ids = sm.dense_ids(df.repartition(7), [F.col("k")]).orderBy("k").collect()
    assert [r.dense_id for r in ids] == list(range(1, 5001))


def test_sample_exact_size_and_reproducibility(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "k")
    a = sm.sample_exact(df, "k", 42, 0.35)
    b = sm.sample_exact(df.repartition(5), "k", 42, 0.35)
    assert a.count() == 350
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())


def test_thin_by_rules_multiplies_probabilities(spark):
    df = spark.range(0, 40000).withColumnRenamed("id", "k") \
        .withColumn("a", F.col("k") % 2 == 0).withColumn("b", F.col("k") % 3 == 0)
    kept = sm.thin_by_rules(df, "k", 42, [("a", F.col("a"), 0.5), ("b", F.col("b"), 0.2)])
    both = df.filter("a and b").count()
    kept_both = kept.filter("a and b").count()
    assert abs(kept_both / both - 0.1) <= _bound(0.1, both)
    assert kept.filter("not a and not b").count() == df.filter("not a and not b").count()


@pytest.mark.parametrize("bins,few", [(4, 1), (4096, 10), (16, 100_000)])
def test_sample_takes_the_smallest_draws_without_a_sort(spark, bins, few):
    # Made-up keys, each twice, so that the last place may fall between copies.
    df = spark.range(3001).select((F.col("id") / 2).cast("long").alias("k"))
    got = sm.sample_exact(df, "k", 7, 0.35, bins=bins, few=few)
    drawn = df.select(hashed_uniform(7, "sample", "k").alias("u"), "k").collect()
    assert sorted(r.k for r in got.collect()) == sorted(k for _, k in sorted(drawn)[:1050])
    plan = got._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_sample_of_few_rows(spark):
    df = spark.range(1).withColumnRenamed("id", "k")
    assert [sm.sample_exact(df, "k", 1, f).count() for f in (0.0, 0.49, 0.5, 1.0)] == [0, 0, 1, 1]
    assert sm.sample_exact(df.where("k > 5"), "k", 1).count() == 0


def test_frequent_values_stay_within_their_error(spark):
    values = [int(v) for v in np.random.default_rng(6).zipf(1.3, 20_000)]
    exact = Counter(map(str, values))
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long").repartition(5)
    for counters in (50, 100_000):
        got = {r.value: r.n for r in frequent_values(rows, "v", counters).collect()}
        error = len(values) / counters
        assert all(exact[v] <= n <= exact[v] + error for v, n in got.items())
        assert {v for v, n in exact.items() if n > error} <= set(got)
