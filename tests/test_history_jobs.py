"""Laws of the jobs that look back: forecast backtest, segment migration, simulated year."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tillcraft.operators import forecast as fc
from tillcraft.plans import forecast_jobs
from tillcraft.plans.common import table


def test_backtest_has_thirty_days_per_cutoff_and_knows_no_future(spark):
    rows = forecast_jobs.forecast_backtest(spark, data_dir("sf0.001")).collect()
    per_cutoff = {}
    for r in rows:
        per_cutoff.setdefault(r.cutoff, []).append((r.forecast_date - r.cutoff).days)
        assert r.mean is None or (r.mean >= 0 and 0 <= r.lower <= r.mean)
    assert len(per_cutoff) == 6 and all(sorted(d) == list(range(1, 31)) for d in per_cutoff.values())


def test_series_until_leaves_out_short_histories(spark):
    days = spark.range(100).select(F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("day"),
                                   F.lit(1).cast("decimal(28,2)").alias("revenue"))
    sizes = {r[0].isoformat(): r[1] for r in
             fc.series_until(days, (30, 40, 41)).groupBy("cutoff").count().collect()}
    assert sizes == {"2025-03-11": 70, "2025-03-01": 60}
