"""Table access with declared schemas and ordered root search."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcraft.schemas import TABLE_SCHEMAS
from tillcraft.sources.csv import read_csv_table


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every table that no root holds."""

    def __init__(self, missing: Sequence[str], roots: Sequence[str]):
        self.missing = list(missing)
        self.roots = list(roots)
        super().__init__(
            f"tables not found in any root: {', '.join(self.missing)} "
            f"(searched {', '.join(self.roots)})")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema (no inference).

    A retail table may also be headed CSV, a file or folder ``name.csv``; it
    is taken where ``root`` has no Parquet table of that name. Its damaged
    records go to quarantine.
    """
    schema = TABLE_SCHEMAS.get(name)
    as_csv = csv_path(root, name)
    if schema is not None and not _exists(spark, table_path(root, name)) and _exists(spark, as_csv):
        return read_csv_table(spark, as_csv, schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``root`` holds the table as Parquet."""
    return _exists(spark, table_path(root, name))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def find_tables(spark: SparkSession, roots: Sequence[str], names: Sequence[str]) -> dict[str, str]:
    """Map each table to the path under the first root that holds it, as
    Parquet or as headed CSV.

    Raises :class:`MissingTablesError` naming all missing tables at once,
    before anything is read or written.
    """
    found: dict[str, str] = {}
    for name in names:
        paths = [p for root in roots for p in (table_path(root, name), csv_path(root, name))]
        path = next((p for p in paths if _exists(spark, p)), None)
        if path:
            found[name] = path
    missing = [n for n in names if n not in found]
    if missing:
        raise MissingTablesError(missing, roots)
    return found
