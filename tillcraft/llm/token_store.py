"""Files of Huffman-coded token ids.

Ids are counted over the whole corpus, and the counts give one canonical code
whose lengths are limited, so that a table indexed by the next bits decodes it.
Documents lie in order of their ids in blocks that are decoded independently. A
block notes the bit offset of every 128th id; from these checkpoints all its
stretches are decoded side by side.

A store is a folder of two Parquet tables: ``code`` (each id with its length in
bits) and ``blocks``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents, map_documents
from tillcraft.llm.components import written
from tillcraft.llm.tokens import WordEncoder, tokenizer_dir
from tillcraft.session import new_run_dir

LONGEST_CODE = 18
STRETCH = 128
BLOCK_SCHEMA = ("part int, first_token long, doc_ids array<long>, doc_tokens array<long>, "
                "checkpoints array<long>, bits binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix code with at most ``longest`` bits, by package-merge."""
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    lengths = np.zeros(len(weights), np.int64)
    if len(weights) < 2:
        return lengths + 1
    packages, levels = np.zeros(0, np.int64), []
    for _ in range(max(longest, len(weights).bit_length())):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        packages = merged[rank][:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(weights) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:taken].sum())
        lengths[:ids] += 1
        taken = 2 * (taken - ids)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class CanonicalCode:
    """The code that follows from the ids' lengths alone."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths[-1])
        room = 1 << (self.width - lengths)
        self.code = np.zeros(ids.max() + 1, np.uint64)
        self.length = np.zeros(ids.max() + 1, np.int64)
        self.code[ids] = (np.cumsum(room) - room) >> (self.width - lengths)
        self.length[ids] = lengths
        self.id_of, self.length_of = np.repeat(ids.astype("<u4"), room), np.repeat(lengths, room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits in 32-bit words, and the checkpoints."""
        lengths = self.length[ids]
        start = np.cumsum(lengths) - lengths
        placed = self.code[ids] << (64 - (start & 31) - lengths).astype(np.uint64)
        word, size = start >> 5, int(lengths.sum() >> 5) + 2
        # The bits of a word do not overlap, so their sum is exact in a double.
        words = np.bincount(word, placed >> np.uint64(32), size) + np.bincount(word + 1, placed & np.uint64(0xFFFFFFFF), size)
        return words.astype(">u4").tobytes(), start[::STRETCH]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """All ids of a block, every stretch one id further at each step."""
        words = np.frombuffer(bits, ">u4").astype(np.uint64)
        double = words << np.uint64(32)
        double[:-1] |= words[1:]
        at, mask = checkpoints.copy(), np.uint64((1 << self.width) - 1)
        out = np.empty((STRETCH, len(at)), "<u4")
        for row in out:
            # The last stretch may be short and run past the end.
            here = double[np.minimum(at >> 5, len(double) - 1)]
            index = here >> (64 - self.width - (at & 31)).astype(np.uint64) & mask
            row[:] = self.id_of.take(index, mode="clip")
            at += self.length_of.take(index, mode="clip")
        return out.T.reshape(-1)[:count]


def count_ids(id_type: str):
    """For batches of ids: how often each occurs in the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                more = np.bincount(np.frombuffer(ids.as_buffer(), id_type), minlength=len(total))
                more[:len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})
    return run


def encode_blocks(code: CanonicalCode, id_type: str, block_tokens: int):
    """For documents in order: blocks of whole documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in held])
            bits, checkpoints = code.encode(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first_token": first, "doc_ids": [d for d, _ in held], "doc_tokens": [len(i) for _, i in held],
                "checkpoints": checkpoints, "bits": bits}], schema=fields)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, np.frombuffer(ids.as_py(), id_type)))
                size += len(held[-1][1])
                if size >= block_tokens:
                    yield block()
                    first, held, size = first + size, [], 0
        if held:
            yield block()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    fields = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    return run


def write_store(tokens: DataFrame, folder: str, id_type: str = "<u4", block_tokens: int = 1 << 16) -> None:
    """Write documents (``doc_id``, ``ids`` as binary numbers of ``id_type``) to a new store.

    The code has a row per different id, so it is as large as the vocabulary. A
    block holds whole documents, at least ``block_tokens`` ids but for the last.
    """
    counts = tokens.select("ids").mapInArrow(count_ids(id_type), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("id").toPandas()
    ids = counts["id"].to_numpy(np.int64)
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    spark = tokens.sparkSession
    table = spark.createDataFrame(pa.table({"id": ids, "length": lengths})) if len(ids) else spark.createDataFrame([], "id long, length long")
    table.coalesce(1).write.parquet(f"{folder}/code")
    code = CanonicalCode(ids, lengths) if len(ids) else None
    (tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(encode_blocks(code, id_type, block_tokens), BLOCK_SCHEMA).write.parquet(f"{folder}/blocks"))


def decode_blocks(code: CanonicalCode):
    """For blocks: their documents' ids, and how many ids come before each in its part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_tokens"], np.int64)
                ids = code.decode(row["bits"], np.array(row["checkpoints"], np.int64), sizes.sum())
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(sizes), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "first": row["first_token"] + ends - sizes,
                    "ids": [i.tobytes() for i in np.split(ids, ends[:-1])]})
    return run


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (the ids of all documents
    before it) and ``ids``, as binary little-endian unsigned 32-bit numbers."""
    table = spark.read.parquet(f"{folder}/code").toPandas()
    blocks = spark.read.parquet(f"{folder}/blocks")
    code = CanonicalCode(table["id"].to_numpy(), table["length"].to_numpy()) if len(table) else None
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(decode_blocks(code), "part int, doc_id long, first long, ids binary")
            .join(F.broadcast(starts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "ids"))


def tokenize(docs: DataFrame, tokenizers: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (16-bit numbers) of each text, ``end_id`` last. A null text is empty."""
    def make():
        encode = WordEncoder(tokenizers)
        return lambda doc_ids, texts: {
            "doc_id": doc_ids, "ids": [np.append(encode(t or ""), end_id).astype("<u2").tobytes() for t in texts]}

    return map_documents(docs, ["doc_id", "text"], "doc_id long, ids binary", make)


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from a store of their ids."""
    folder = new_run_dir(spark, "token-store")
    write_store(written(tokenize(documents(spark, root), tokenizer_dir(), 1), "token-ids"), folder, "<u2")
    return read_store(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
