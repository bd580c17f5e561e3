"""Token counts of documents in flat, unindexed token files.

Such a file is nothing but token ids, document after document, with an
end-of-document id after each. Blocks are searched for that id with vector
operations. A document that crosses block borders is put together from the
blocks' open ends, which a running count over the blocks in order supplies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

BLOCK_SCHEMA = "file string, block long, first_token long, tokens long, length long, complete boolean, ends boolean"
TASK_BYTES = 128 << 20


def file_at(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the file's name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def can_read_ranges(path: str) -> bool:
    """Whether parts of the file can be read without Spark."""
    try:
        system, name = file_at(path)
        return system.get_file_info(name).is_file
    except (OSError, ValueError, NotImplementedError):
        return False


def scan_blocks(end_id: int, id_type: str, block_tokens: int):
    """For blocks (``path``, ``block``, and ``content`` if the whole file was
    read): the stretches between separators in each.

    ``complete`` stretches lie between two separators of the block. The others
    touch a border: ``ends`` tells whether a separator follows.
    """
    size = np.dtype(id_type).itemsize * block_tokens

    def read(path: str, block: int) -> bytes:
        system, name = file_at(path)
        with system.open_input_file(name) as file:
            file.seek(block * size)
            return file.read(size)

    def scan(path: str, block: int, raw: bytes) -> pd.DataFrame:
        part = np.frombuffer(raw, dtype=id_type)
        ends = np.flatnonzero(part == end_id)
        starts = np.concatenate([[0], ends + 1])
        stops = np.append(ends, len(part))
        inner = np.arange(len(starts)) < len(ends)
        return pd.DataFrame({
            "file": path, "block": block, "first_token": block * block_tokens + starts, "tokens": len(part),
            "length": stops - starts, "complete": (np.arange(len(starts)) > 0) & inner, "ends": inner})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if "content" in rows:
                for path, content in zip(rows["path"], rows["content"]):
                    for block, first in enumerate(range(0, len(content), size)):
                        yield scan(path, block, content[first:first + size])
            else:
                for path, block in zip(rows["path"], rows["block"]):
                    yield scan(path, block, read(path, block))
    return run


def count_document_tokens(spark: SparkSession, folder: str, end_id: int, id_type: str = "<u2",
                          block_tokens: int = 1 << 20) -> DataFrame:
    """One row per document in the token files under ``folder``.

    ``file``, ``start`` (the ids before it in its file) and ``n_tokens``,
    without its separator. What follows a file's last separator counts as a
    document if it has any token. Tasks read single blocks, so files may have any
    size. Only in a store that pyarrow cannot open are files read whole, by
    Spark, which refuses those over 2 GB.
    """
    files = spark.read.format("binaryFile").load(folder)
    size = np.dtype(id_type).itemsize * block_tokens
    found = files.agg(F.min("path").alias("path"), F.sum("length").alias("length")).first()
    if found.path is None or can_read_ranges(found.path):
        tasks = max(spark.sparkContext.defaultParallelism, (found.length or 0) // TASK_BYTES + 1)
        blocks = (files.where("length > 0")
                  .select("path", F.explode(F.sequence(F.lit(0), F.ceil(F.col("length") / size) - 1)).alias("block"))
                  .repartition(tasks, "path", "block"))
    else:
        blocks = files.select("path", "content")
    stretches = blocks.mapInPandas(scan_blocks(end_id, id_type, block_tokens), BLOCK_SCHEMA)
    # A document's open pieces share the number of separators before them.
    edge = stretches.where("not complete")
    before = Window.partitionBy("file").orderBy("block", "first_token").rowsBetween(Window.unboundedPreceding, -1)
    joined = (edge.withColumn("document", F.coalesce(F.sum(F.col("ends").cast("int")).over(before), F.lit(0)))
              .groupBy("file", "document")
              .agg(F.min("first_token").alias("start"), F.sum("length").alias("n_tokens"), F.max("ends").alias("ended"))
              .where("ended or n_tokens > 0"))
    return (stretches.where("complete").select("file", F.col("first_token").alias("start"), F.col("length").alias("n_tokens"))
            .unionByName(joined.select("file", "start", "n_tokens")))
