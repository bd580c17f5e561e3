"""Upsert the sales feed into a clean sales table, one arrival day at a time.

The target holds the latest row of every sale, keyed by transaction_id, and
merging keeps the row with the latest loaded_at. A day counts as merged with
the rows it had; one to which sales were added since is merged again. A stop
after any day resumes after the last merged day, and merging a day once more
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.functions import utc_day
from tillcraft.operators import cleaning
from tillcraft.schemas import TRANSACTIONS
from tillcraft.streaming.keyed_table import KeyedTable, is_complete


def target_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{target_dir}/sales", TRANSACTIONS, "transaction_id", "loaded_at")


def pending_days(tx: DataFrame, target_dir: str) -> dict[str, str]:
    """Arrival days (UTC) in the feed not yet merged as they are now, in day
    order, each with its name: the day, its rows and latest arrival."""
    spark, path = tx.sparkSession, f"{target_dir}/merged_days"
    done = set()
    if is_complete(spark, path):
        done = {r.name for r in spark.read.schema("name string").parquet(path).collect()}
    days = (tx.groupBy(utc_day("loaded_at").alias("d"))
            .agg(F.count("*").alias("n"), F.unix_micros(F.max("loaded_at")).alias("last"))
            .orderBy("d").collect())
    named = {str(r.d): f"{r.d}_{r.n}_{r.last}" for r in days}
    return {day: name for day, name in named.items() if name not in done}


def merge_batches(spark: SparkSession, tx: DataFrame, target_dir: str,
                  days_per_commit: int = 31, stop_after_commits: int | None = None) -> int:
    """Merge every pending arrival day of ``tx`` into the target, in day order.

    Up to ``days_per_commit`` consecutive days are merged by one write, as each
    reads the feed. Returns the number of days merged.
    """
    target, todo = target_table(spark, target_dir), pending_days(tx, target_dir)
    groups = [list(todo)[i:i + days_per_commit] for i in range(0, len(todo), days_per_commit)]
    for days in groups[:stop_after_commits]:
        batch = hashlib.sha256(" ".join(todo[day] for day in days).encode()).hexdigest()
        target.merge(tx.filter(utc_day("loaded_at").isin([dt.date.fromisoformat(day) for day in days])), f"{days[0]}_{batch}")
        names = spark.createDataFrame([(todo[day],) for day in days], "name string")
        names.coalesce(1).write.mode("append").parquet(f"{target_dir}/merged_days")
    return sum(map(len, groups[:stop_after_commits]))


def merged_latest(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest raw row per transaction_id."""
    return target_table(spark, target_dir).read()


def merged_target(spark: SparkSession, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clean sales, quarantined latest rows with reason) of the merged target."""
    return cleaning.split_valid(merged_latest(spark, target_dir))
