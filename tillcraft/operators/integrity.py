"""Referential integrity between the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.session import saved

REFERENCES = ["transactions.customer_id", "transactions.product_id",
              "reviews.transaction_id", "reviews.product_id",
              "reviews.product_id->transactions.product_id"]


class BrokenReferenceError(ValueError):
    """A reference marked required has keys that match nothing."""


def _missing_keys(rows: DataFrame, key_cols: Sequence[str], null_col: str, keys: DataFrame) -> DataFrame:
    """Keys of ``rows`` that are not among ``keys``, with their number of rows ``n``.

    Rows are counted per key first, so that a key with very many rows is one row
    in the join.
    """
    used = rows.where(F.col(null_col).isNotNull()).groupBy(*key_cols).agg(F.count("*").alias("n"))
    return saved(used.join(keys, list(key_cols), "left_anti"), "missing_keys")


def _broken_rows(rows: DataFrame, name: str, key_cols: Sequence[str], null_col: str, missing: DataFrame) -> DataFrame:
    """The raw rows whose reference is null or missing."""
    same = F.lit(True)
    for c in key_cols:
        same = same & rows[c].eqNullSafe(missing[c])
    null = F.col(null_col).isNull()
    found = [(rows.where(null), "null"), (rows.where(~null).join(missing, same, "left_semi"), "missing")]
    parts = [part.select(F.lit(name).alias("reference"), F.lit(status).alias("status"),
                         F.to_json(F.struct(*rows.columns)).alias("row")) for part, status in found]
    return parts[0].unionByName(parts[1])


def reference_report(tx: DataFrame, reviews: DataFrame, shoppers: DataFrame,
                     products: DataFrame, required: Sequence[str] = ()
                     ) -> tuple[DataFrame, DataFrame]:
    """Counts per reference and the broken rows.

    Returns ``(report, broken)``: the report has reference, rows, null_refs,
    missing and matched; ``broken`` holds each null or dangling raw row as
    JSON with its reference and status. Raises
    :class:`BrokenReferenceError` when a reference in ``required`` has
    missing keys.
    """
    checks = [(tx, ["customer_id"], "customer_id", shoppers), (tx, ["product_id"], "product_id", products),
              (reviews, ["transaction_id"], "transaction_id", tx), (reviews, ["product_id"], "product_id", products),
              (reviews, ["transaction_id", "product_id"], "product_id", tx)]
    report = broken = None
    for name, (rows, key_cols, null_col, target) in zip(REFERENCES, checks):
        missing = _missing_keys(rows, key_cols, null_col, target.select(*key_cols))
        counts = (rows.agg(F.count("*").alias("rows"), F.count_if(F.col(null_col).isNull()).alias("null_refs"))
                  .withColumn("missing", F.coalesce(missing.select(F.sum("n")).scalar(), F.lit(0)))
                  .select(F.lit(name).alias("reference"), "rows", "null_refs", "missing",
                          (F.col("rows") - F.col("null_refs") - F.col("missing")).alias("matched")))
        found = _broken_rows(rows, name, key_cols, null_col, missing)
        report = counts if report is None else report.unionByName(counts)
        broken = found if broken is None else broken.unionByName(found)
    if required:
        bad = (report.filter(F.col("reference").isin(list(required)) & (F.col("missing") > 0))
               .select("reference").limit(len(required)).collect())
        if bad:
            raise BrokenReferenceError(
                "missing keys in required references: " + ", ".join(r[0] for r in bad))
    return report, broken
