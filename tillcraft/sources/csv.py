"""Headed CSV sink and source.

Text survives a round trip value for value: NULL is written as an empty
unquoted field and empty text as a quoted empty field ``""``. On read, an
unquoted empty field maps to a private marker that is then taken as NULL,
while a quoted empty field stays empty text, so the two stay distinct.
Fields are quoted when they hold a separator, quote or line break; leading
and trailing spaces are kept. Timestamps keep their microseconds and offset.

Files are read line by line, in parallel, although a quoted text may hold line
breaks: a record ends with a line before which, and in which, an even number of
quotes has been seen since the start of the file. Where every line has an even
number, each is a record and is parsed as it is read. Otherwise tasks count the
quotes of their own lines, and the parity of earlier parts is added. Only the
lines of records that span several are moved to be put together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StringType, StructField, StructType

from tillcraft.session import saved
from tillcraft.shipping import ship_module_by_value

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# What an unquoted empty field reads as before it is taken as NULL; it
# cannot occur in UTF-8 text written by the sink.
_NULL_MARKER = "\u0000null\u0000"

# A record of more characters than this is taken for an unclosed quote.
LONGEST_RECORD = 1 << 26

ship_module_by_value(__name__)

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a headed, comma-separated folder with no index column.

    ``overwrite=True`` replaces the folder; the caller must own it.
    """
    (df.write.mode("overwrite" if overwrite else "errorifexists")
       .options(**CSV_OPTIONS)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part of a file and follow the parity of its quotes.

    ``odd``: the line has an odd number of quotes; ``inside``: so have the earlier
    lines of the part; ``opened``: the last odd line before this one.
    """
    part, line, inside, opened = None, 0, 0, -1
    for batch in batches:
        odd = pc.fill_null(pc.count_substring(batch["value"], '"'), 0).to_numpy(zero_copy_only=False) & 1
        files, blocks = batch["file"], batch["block"]
        edges = [] if len(odd) < 2 else (1 + np.flatnonzero(pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])))).tolist()
        columns = []
        for start, end in zip([0] + edges, edges + [len(odd)]):
            if start == end:
                continue
            this = (files[start].as_py(), blocks[start].as_py())
            if part != this:
                part, line, inside, opened = this, 0, 0, -1
            here = odd[start:end]
            lines = line + np.arange(end - start)
            seen = np.maximum.accumulate(np.concatenate([[opened], np.where(here, lines, -1)]))
            parity = (inside + np.cumsum(here)) & 1
            columns.append((lines, here, parity ^ here, seen[:-1]))
            line, inside, opened = lines[-1] + 1, parity[-1], seen[-1]
        if columns:
            lines, odds, insides, opens = (np.concatenate(c) for c in zip(*columns))
            yield pa.RecordBatch.from_arrays(
                [batch["value"], batch["file"], batch["block"], pa.array(lines.astype(np.int64)), pa.array(odds.astype(bool)),
                 pa.array(insides.astype(bool)), pa.array(opens.astype(np.int64), mask=opens < 0)],
                ["value", "file", "block", "line", "odd", "inside", "opened"])


def _text(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))


_ODD = "contains({0}, '\"') and (length({0}) - length(replace({0}, '\"', ''))) % 2 = 1"


def _line_records(text: DataFrame, schema: StructType) -> DataFrame | None:
    """Every line as a record with its ``row``, or the ``reason`` why it has none. None
    if that is not what lines are: if one has an odd number of quotes, or a
    carriage return at its end although the header has none."""
    if text.where(_ODD.format("value")).limit(1).count():
        return None
    lines = text.select("file", (F.col("block") == 0).alias("top"), F.monotonically_increasing_id().alias("id"),
                        F.expr("endswith(value, '\r')").alias("cr"),
                        F.expr("nullif(if(endswith(value, '\r'), left(value, length(value) - 1), value), '')").alias("text"),
                        F.lit(False).alias("open"))
    parsed = _parsed(lines, schema)
    parsed = saved(parsed.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))), "csv-records")
    # The ids of a part's lines ascend, so the header has the lowest of its part.
    top = F.when(F.col("top"), F.col("id"))
    files = saved(parsed.groupBy("file").agg(F.min(top).alias("id"), (F.max("cr") & ~F.min_by("cr", top)).alias("mixed")), "csv-files")
    if not files.where("mixed").isEmpty():
        return None
    return parsed.join(F.broadcast(files.select("id")), "id", "left_anti").where("row is not null or reason is not null")


def _read_lines(text: DataFrame) -> DataFrame:
    """Lines with their number in the file, the parity of the quotes before them
    (``inside``) and the line that held the last odd quote (``opened``)."""
    lines = text.mapInArrow(_count_quotes, "value string, file string, block long, line long, odd boolean, "
                                           "inside boolean, opened long")
    file = Window.partitionBy("file")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The ids of a part's lines are consecutive, as one task reads it from end to end.
    parts = (text.select("file", "block", F.monotonically_increasing_id().alias("id"), F.expr("endswith(value, '\r')").alias("cr"),
                         F.expr(_ODD.format("value")).alias("odd"))
             .groupBy("file", "block")
             .agg(F.count("*").alias("lines"), F.count_if("odd").alias("odds"),
                  (F.max(F.when(F.col("odd"), F.col("id"))) - F.min("id")).alias("last"), F.min_by("cr", "id").alias("cr"))
             .withColumn("crlf", F.expr("block = 0 and cr"))
             .withColumns({"first": F.coalesce(F.sum("lines").over(earlier), F.lit(0)),
                           "flip": F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2 == 1,
                           "crlf": F.max("crlf").over(file)})
             .withColumn("before", F.last(F.col("first") + F.col("last"), ignorenulls=True).over(earlier))
             .select("file", "block", "first", "flip", "before", "crlf"))
    return lines.join(saved(parts, "csv-parts"), ["file", "block"]).select(
        "file", "value", "odd", "crlf", (F.col("first") + F.col("line")).alias("line"),
        (F.col("inside") != F.col("flip")).alias("inside"),
        F.coalesce(F.col("first") + F.col("opened"), "before", F.lit(0)).alias("opened"))


def _records(lines: DataFrame, longest: int) -> DataFrame:
    """Records (``file``, first ``line``, number of ``lines``, ``text``) below the headers.

    ``open`` marks those that span lines, and the lines of what is too long for a record.
    """
    lines = lines.where("line > 0")
    strip = "if(crlf and endswith({0}, '\r'), left({0}, length({0}) - 1), {0})"
    single = (lines.where("not inside and not odd").select("file", "line", F.lit(1).alias("lines"), F.lit(False).alias("open"),
                                                             F.expr(strip.format("value")).alias("text"))
              .where("text != ''"))
    several = lines.where("inside or odd").withColumn("record", F.expr("if(inside, opened, line)"))
    sizes = several.groupBy("file", "record").agg((F.sum(F.length("value") + 1) > longest).alias("too_long"))
    several = several.join(sizes, ["file", "record"])
    whole = (several.where("not too_long").groupBy("file", "record", "crlf")
             .agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("parts"))
             .select("file", F.col("parts")[0]["line"].alias("line"), F.size("parts").alias("lines"), (F.size("parts") > 1).alias("open"),
                     F.array_join("parts.value", "\n").alias("text"), "crlf")
             .withColumn("text", F.expr(strip.format("text"))).drop("crlf"))
    return single.unionByName(whole).unionByName(
        several.where("too_long").select("file", "line", F.lit(1).alias("lines"), F.lit(True).alias("open"), F.col("value").alias("text")))


def _parsed(records: DataFrame, schema: StructType) -> DataFrame:
    """Records with their ``row``, or the ``reason`` why they have none."""
    bad = "_bad_record"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema.fields, StructField(bad, StringType())])
    options = {**CSV_OPTIONS, "nullValue": _NULL_MARKER, "emptyValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad}
    odd = F.expr(_ODD.format("text"))
    # In a record over several lines, all quotes must enclose whole fields.
    stray = F.regexp_replace(F.expr("replace(text, '\"\"', '')"), r'(^|,)"[^"]*+"(?=,|\z)', "$1").contains('"')
    reason = (F.when(odd | (F.col("open") & stray), "a quote does not close")
              .when(F.col("row")[bad].isNotNull(), "does not fit the schema"))
    return records.withColumn("row", F.from_csv("text", ddl, options)).withColumn("reason", reason)


def _after_unclosed_quotes(lines: DataFrame, failed: DataFrame, schema: StructType, longest: int) -> tuple[DataFrame, DataFrame]:
    """Records that a quote without its partner hid, and what remains of ``failed``.

    After such a quote the others are taken the wrong way round, so the files
    are read once more with inside and outside exchanged. What makes a row there,
    and lies in failed records here, is one.
    """
    torn = failed.select("file", F.col("line").alias("record"), "reason", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    torn = torn.withColumn("line", F.col("record") + F.col("at"))
    turned = lines.join(failed.select("file").distinct(), "file", "left_semi").withColumn("inside", ~F.col("inside"))
    found = _parsed(_records(turned, longest), schema).where("reason is null")
    covered = found.select("file", F.col("line").alias("start"), "lines", F.explode(F.expr("sequence(line, line + lines - 1)")).alias("line"))
    complete = (covered.join(torn, ["file", "line"]).groupBy("file", "start", "lines").agg(F.count("*").alias("n"))
                .where("n = lines").select("file", F.col("start").alias("line")))
    found = saved(found.join(complete, ["file", "line"]).select("file", "line", "lines", "row"), "csv-found-again")
    kept = found.select("file", F.explode(F.expr("sequence(line, line + lines - 1)")).alias("line"))
    record = Window.partitionBy("file", "record").orderBy("line")
    left = (torn.join(kept, ["file", "line"], "left_anti").withColumn("run", F.col("line") - F.row_number().over(record))
            .groupBy("file", "record", "run", "reason").agg(F.sort_array(F.collect_list(F.struct("line", "text"))).alias("parts")))
    return found.select("row"), left.select(F.array_join("parts.text", "\n").alias("text"), "reason")


def ingest_csv(spark: SparkSession, path: str, schema: StructType | None = None,
               longest: int = LONGEST_RECORD) -> tuple[DataFrame, DataFrame]:
    """Read headed CSV files; records that do not fit go to quarantine.

    Returns ``(rows, quarantine)``, both written once. ``rows`` has exactly
    ``schema``; a record fits if it has one field per column and every value
    parses as the column's type. Without a schema, columns take the names in the
    header and the narrowest types that hold all their values
    (:func:`profile_columns`). ``quarantine`` has each damaged record's whole text
    (``line``) and the ``reason``. A quote that never closes costs only its own
    record. Blank lines are no records, and files need not end with a line break.
    """
    if schema is None:
        texts, quarantine = ingest_csv(spark, path, csv_header(spark, path), longest)
        return with_types(texts, profile_columns(texts)), quarantine
    text = _text(spark, path)
    parsed = _line_records(text, schema)
    if parsed is None:
        lines = _read_lines(text)
        parsed = _parsed(_records(lines, longest), schema)
        parsed = saved(parsed.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))), "csv-records")
    rows, failed = parsed.where("reason is null").select("row"), parsed.where("reason is not null")
    quarantine = failed.select("text", "reason")
    if not failed.where("open").isEmpty():
        found, quarantine = _after_unclosed_quotes(lines, failed, schema, longest)
        rows, quarantine = rows.unionByName(found), saved(quarantine, "csv-quarantine")
    return rows.select(*(F.col("row")[name].alias(name) for name in schema.names)), quarantine.withColumnRenamed("text", "line")


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of headed CSV files. Damaged records are left out and stay in
    the quarantine table that :func:`ingest_csv` writes."""
    return ingest_csv(spark, path, schema)[0]


def csv_header(spark: SparkSession, path: str) -> StructType:
    """The column names of a file's first line, all as text. No more is read."""
    row = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .where("_metadata.file_block_start = 0").first())
    first = row.value if row else ""
    names = next(csv.reader([first.removeprefix("\ufeff").rstrip("\r")]), [])
    return StructType([StructField(name, StringType()) for name in names])


def profile_columns(texts: DataFrame) -> DataFrame:
    """The type of every text column, and what it holds.

    ``type`` is the first of bigint, double, timestamp and string that fits all
    values. Returns ``column_name``, ``type``, ``rows``, ``nulls``, ``distinct_values`` and the
    smallest and largest value as written, numbers and times compared by value.

    Every column is counted by itself: together, those with very many values would
    leave no memory to count the others where they are read.
    """
    return reduce(DataFrame.unionByName, (_profile_column(texts, name) for name in texts.columns))


def _profile_column(texts: DataFrame, column: str) -> DataFrame:
    values = (texts.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count("*").alias("n"))
              .withColumns({"whole": F.expr(r"if(value rlike '^-?[0-9]+\\z', try_cast(value as bigint), null)"),
                            "number": F.expr(r"if(value rlike '^-?[0-9]+([.][0-9]+)?\\z', try_cast(value as double), null)"),
                            "time": F.expr(r"if(value rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:]{8}[.][0-9]{6}Z\\z', "
                                           "try_cast(value as timestamp), null)")}))
    kinds = {"bigint": "whole", "double": "number", "timestamp": "time", "string": "value"}
    fits = {t: F.count_if(F.col(c).isNull() & F.col("value").isNotNull()) == 0 for t, c in kinds.items()}
    kind = F.when(F.count("value") == 0, "string")
    for name in kinds:
        kind = kind.when(fits[name], name)

    def end(pick) -> dict:
        return {t: pick(F.when(F.col("value").isNotNull(), F.struct(c, F.col("value").alias("written")))) for t, c in kinds.items()}

    found = values.agg(
        F.lit(column).alias("column_name"), kind.alias("type"), F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), *(c.alias(f"min_{t}") for t, c in end(F.min).items()),
        *(c.alias(f"max_{t}") for t, c in end(F.max).items()))

    def chosen(which: str):
        return F.coalesce(*(F.when(F.col("type") == t, F.col(f"{which}_{t}")["written"]) for t in kinds)).alias(f"{which}_value")

    return (found.select("column_name", "type", "rows", "nulls", "distinct_values", chosen("min"), chosen("max"))
            .where("rows > 0"))


def with_types(texts: DataFrame, profile: DataFrame) -> DataFrame:
    """Text columns cast to the types that ``profile`` found for them."""
    types = {r.column_name: r.type for r in profile.select("column_name", "type").collect()}
    return texts.select(*(F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in texts.columns))
