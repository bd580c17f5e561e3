"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.session import new_run_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared output folder, so that later steps
    neither recompute them nor depend on the executor that made them."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id in
    ``links`` (``a``, ``b``).

    Alternates two steps that keep the components while bending links towards
    small ids: every id tells its larger neighbours, then its smaller ones, of
    the smallest id it knows. Ends when all links point at their smallest id,
    after a number of rounds that grows with the logarithm of the path length.
    """
    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges if not larger else edges.unionByName(
            edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        near = both.join(least, "a")
        told = near.where("b > a" if larger else "b < a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            told = told.unionByName(least.select("a", F.col("low").alias("b")))
        return told.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct())
    seen = None
    while True:
        for larger in (True, False):
            edges = written(towards_smallest(edges, larger), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    ends = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return ends.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
