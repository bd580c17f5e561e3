"""The most frequent values of a column in bounded memory.

A Misra-Gries summary keeps a fixed number of counters. When it has more, all are
lowered by the count of the first that is too many, and what falls to zero is
dropped. Summaries of parts can be added up: a value occurs at most as often as
its counters and all that was lowered say, which is too much by no more than the
number of values over the number of counters (Agarwal et al., Mergeable
Summaries, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcraft.shipping import ship_module_by_value


def _summarise(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, lowered = pd.Series(dtype="int64"), 0
        for batch in batches:
            held = held.add(batch["value"].value_counts(), fill_value=0).astype("int64")
            if len(held) > counters:
                least = int(held.nlargest(counters + 1).iloc[-1])
                held, lowered = held[held > least] - least, lowered + least
        yield pd.DataFrame({"value": [None, *held.index], "n": [lowered, *held.to_numpy()]})
    return run


def frequent_values(rows: DataFrame, column: str, counters: int = 20_000) -> DataFrame:
    """``value`` and ``n``, at least its number of rows and at most a ``counters``-th of
    all rows above it. A value with more rows than that is never missing; null values
    do not count."""
    parts = (rows.select(F.col(column).cast("string").alias("value")).where("value is not null")
             .mapInPandas(_summarise(counters), "value string, n long").groupBy("value").agg(F.sum("n").alias("n")))
    lowered = F.coalesce(parts.where("value is null").select(F.sum("n")).scalar(), F.lit(0))
    return parts.where("value is not null").select("value", (F.col("n") + lowered).alias("n"))


ship_module_by_value(__name__)
