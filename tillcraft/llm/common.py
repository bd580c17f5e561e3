"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.sources import read_table

# A side of at most this many narrow rows (an id and a few numbers, under
# 50 bytes each) is small enough to send to every executor.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def id_fold(column: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def small_or_plain(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcasting if it has at most ``rows`` rows, else
    as it is, so that a join with it shuffles. Only for narrow rows."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most about ``bound`` rows, chosen by a hash of ``key``.

    The choice depends on the keys alone, not on partitioning. Tables of up
    to ``bound`` rows are taken whole.
    """
    total = rows.count()
    if total <= bound:
        return rows
    cut = int(bound / total * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < cut)


def map_documents(docs: DataFrame, columns: Sequence[str], schema: str,
                  make: Callable[[], Callable[..., dict]]) -> DataFrame:
    """Run a Python function over batches of the given columns.

    ``make`` runs once per task and returns a function that takes one list
    per column and returns the output columns by name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                out = work(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_pydict(out, schema=fields)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return docs.select(*columns).mapInArrow(run, schema)
