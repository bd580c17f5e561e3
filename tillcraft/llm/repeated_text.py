"""Removal of byte strings that occur earlier in the corpus.

Strings get a name (a hash) from the names of their halves: 1, 2, 4 up to 32
bytes, as in prefix doubling, but within a task. Spark then sorts positions by
name once; those whose name is unique cannot begin a repeat and drop out. The
rest are compared by a hash of the whole stretch around them, and where that
differs, window by window.

Only one position in about 35 takes part. Of every window of the wanted length
it is the one where the 32-byte string with the least name lies, so that equal
windows pick the same position. Neighbouring windows with the same pick form a
run, and runs are compared as a whole before any single window is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents, map_documents, small_or_plain
from tillcraft.llm.components import written

UNIT = 32
SEGMENT = 1 << 19
POSITION = np.uint64((1 << 20) - 1)
BYTE_NAMES = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def string_names(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for the string of ``size`` bytes (a power of two) at each position."""
    names, half = BYTE_NAMES[data], 1
    while half < size:
        names = names[:-half] * MIX + names[half:]
        names ^= names >> np.uint64(31)
        half *= 2
    return names


def window_names(data: np.ndarray, length: int) -> np.ndarray:
    """A name for the string of ``length`` bytes at each position, from two
    strings of half that length or more that cover it."""
    part = 1 << (length.bit_length() - 1)
    names = string_names(data, part)
    rest = length - part
    return names[:len(names) - rest] * MIX + names[rest:]


def runs_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their pick: first window, number, name of the pick."""
    windows = len(data) - length + 1
    if windows < 1:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    names = string_names(data, UNIT)
    keys = (names & ~POSITION) | np.arange(len(names), dtype=np.uint64)
    least, width, wanted = keys, 1, length - UNIT + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        rest = wanted - width
        least = np.minimum(least[:-rest], least[rest:])
    picks = (least & POSITION).astype(np.int64)
    first = np.flatnonzero(np.r_[True, picks[1:] != picks[:-1]])
    return first, np.diff(np.r_[first, windows]), names[picks[first]]


def segments(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text's bytes in overlapping stretches that share no window."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    for start in range(0, max(1, len(data) - length + 1), SEGMENT):
        yield start, data[start:start + SEGMENT + length - 1]


def name_runs(length: int):
    """For texts: every run with the name of its pick and of its whole stretch.

    ``place`` is the run's first window times 256 plus its number of windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names, stretches, places = [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for start, data in segments(text.as_py() or "", length):
                    first, count, name = runs_of(data, length)
                    raw = data.tobytes()
                    stretches.append(np.array([xxhash.xxh3_64_intdigest(raw[a:a + n + length - 1])
                                               for a, n in zip(first.tolist(), count.tolist())], np.uint64))
                    ids.append(np.full(len(first), key))
                    names.append(name)
                    places.append((first + start) * 256 + count)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.uint64).view(np.int64)) for c in (ids, names, stretches, places)],
                    ["doc_id", "name", "stretch", "place"])
    return run


def cut_stretches(length: int):
    """For texts and their open runs: the bytes each run covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, names, places, found = [], [], [], []
            for key, text, open_runs in zip(*(batch.column(i) for i in range(3))):
                raw = text.as_py().encode("utf-8", "replace")
                for r in open_runs.as_py():
                    start, count = divmod(r["place"], 256)
                    ids.append(key.as_py())
                    names.append(r["name"])
                    places.append(r["place"])
                    found.append(raw[start:start + count + length - 1])
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "name": names, "place": places, "bytes": found})
    return run


def repeated_windows(length: int, most: int = 20_000):
    """For runs sorted by name and place in the corpus: stretches of windows seen earlier.

    At most about ``most`` runs are held at a time; of a name that has more,
    the 8-byte names of its windows are kept from one lot to the next.
    """
    def spans(rows: list[tuple], seen: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        names = [window_names(np.frombuffer(r[3], np.uint8), length) for r in rows]
        sizes = np.array([len(n) for n in names])
        flat = np.concatenate(names)
        order = np.argsort(flat, kind="stable")
        again = np.zeros(len(flat), bool)
        again[order[1:]] = flat[order[1:]] == flat[order[:-1]]
        again |= np.isin(flat, seen)
        owner = np.repeat(np.arange(len(rows)), sizes)
        start = np.array([r[2] // 256 for r in rows])[owner] + np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        edge = np.r_[True, (again[1:] != again[:-1]) | (owner[1:] != owner[:-1])]
        first = np.flatnonzero(edge)
        last = np.r_[first[1:], len(flat)] - 1
        keep = again[first]
        last_name = np.concatenate([n for r, n in zip(rows, names) if r[1] == rows[-1][1]])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([r[0] for r in rows], np.int64)[owner[first[keep]]]), pa.array(start[first[keep]]),
             pa.array(start[last[keep]] + length)], ["doc_id", "start", "end"]), last_name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        seen, seen_name = np.zeros(0, np.uint64), None
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in ("doc_id", "name", "place", "bytes")))
            while len(held) > most:
                out, last = spans(held[:most], seen)
                yield out
                seen = np.union1d(seen, last) if seen_name == held[most - 1][1] else np.unique(last)
                seen_name, held = held[most - 1][1], held[most:]
        if held:
            yield spans(held, seen)[0]
    return run


def remove_spans(texts: list[str], spans: list[list[dict]]) -> dict:
    """What is left of each text, in numbers and as a digest."""
    out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
    for text, found in zip(texts, spans):
        raw, kept, at, removed, count = text.encode("utf-8", "replace"), [], 0, 0, 0
        stop = -1
        for start, end in sorted((s["start"], s["end"]) for s in found):
            if start > stop:
                count += 1
                kept.append(raw[at:start])
            removed += max(0, end - max(start, at))
            stop = at = max(at, end)
        kept.append(raw[at:])
        for column, value in zip(out.values(), (len(raw), removed, count, hashlib.sha256(b"".join(kept)).hexdigest())):
            column.append(value)
    return out


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Stretches (``doc_id``, ``start``, ``end``, in bytes) of ``docs`` to remove.

    They cover every byte that lies in a string of ``length`` bytes (64 to 200)
    which also starts earlier: in a document of smaller ``doc_id``, or earlier
    in the same. Stretches may overlap.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    runs = texts.mapInArrow(name_runs(length), "doc_id long, name long, stretch long, place long")
    same_name = Window.partitionBy("name")
    compared = (runs.withColumn("earlier", F.lag("stretch").over(same_name.orderBy("stretch", "doc_id", "place")))
                .withColumns({"low": F.min("stretch").over(same_name), "high": F.max("stretch").over(same_name)})
                .withColumn("repeat", F.coalesce(F.col("earlier") == F.col("stretch"), F.lit(False)))
                .where("repeat or low != high").select("doc_id", "name", "place", "repeat"))
    compared = written(compared, "runs")
    first = F.expr("place div 256")
    whole = compared.where("repeat").select("doc_id", first.alias("start"), (first + F.col("place") % 256 + length - 1).alias("end"))
    still_open = compared.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("name", "place")).alias("runs"))
    with_open = texts.join(small_or_plain(still_open.select("doc_id")), "doc_id", "left_semi")
    stretches = (with_open.join(still_open, "doc_id").select("doc_id", "text", "runs")
                 .mapInArrow(cut_stretches(length), "doc_id long, name long, place long, bytes binary"))
    single = (stretches.repartition("name").sortWithinPartitions("name", "doc_id", "place")
              .mapInArrow(repeated_windows(length), "doc_id long, start long, end long"))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per row of ``docs`` what is left once repeats are removed.

    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches that do not
    touch) and ``kept_sha256``. A null text counts as empty. ``doc_id`` must be
    unique, as its order decides which of two equal strings stays.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = written(find_repeats(docs, length).groupBy("doc_id")
                    .agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    touched = small_or_plain(spans.select("doc_id"))
    plain = docs.join(touched, "doc_id", "left_anti").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))

    def make():
        return lambda ids, texts, found: {"doc_id": ids, **remove_spans(texts, found)}

    cut = map_documents(docs.join(touched, "doc_id", "left_semi").join(spans, "doc_id"), ["doc_id", "text", "spans"],
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", make)
    return plain.unionByName(cut)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without 100-byte strings that start earlier in the corpus."""
    return remove_repeats(documents(spark, root))
