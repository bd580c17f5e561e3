"""Small relational helpers: feature selection and checked attribute lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_features(df: DataFrame, columns: Sequence[str],
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in order and rename some of them."""
    out = df.select(*columns)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def lookup_attribute(df: DataFrame, dim: DataFrame, key: str, column: str,
                     alias: str | None = None) -> DataFrame:
    """Add one attribute of the dimension row matching ``key``; a miss fails the job.

    The dimension must have one row per key. A row whose key matches no
    dimension row raises an error naming the key instead of silently
    dropping or nulling the row.
    """
    name = alias or column
    lookup = dim.select(F.col(key).alias("_lk"), F.col(column).alias("_lv"), F.lit(True).alias("_hit"))
    joined = df.join(lookup, df[key] == lookup["_lk"], "left")
    value = F.when(F.col("_hit").isNull(),
                   F.raise_error(F.concat(F.lit(f"no {column} for {key} "),
                                          F.col(key).cast("string")))).otherwise(F.col("_lv"))
    return joined.withColumn(name, value).drop("_lk", "_lv", "_hit")
