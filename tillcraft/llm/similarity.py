"""Exact Jaccard join of documents on their word shingles.

Jaccard distance is a metric, which the join uses at three levels:

1. Single shingles are the first pivots. Two sets at similarity ``s`` or more
   differ in so few shingles that the first one they share, in any common order,
   is among the first ``n - ceil(s * n) + 1`` of either, and still earlier in the
   smaller set. Every document goes to the groups of its own first ones, rarest
   first, so that passages that many documents share make no groups.
2. Inside a group, documents are pivots, and each draws the ones near it into
   its region. Parity bitmaps of the sets stand for them: they never differ in
   more bits than the sets do in shingles. A document outside a region joins it
   too if, by the triangle inequality, it may still link with a member. Texts
   that merely share a shingle stay apart, so regions do not grow with the corpus.
3. Regions with a document in common merge, and only their members' sets are
   compared. Whatever lies within the linking distance of a region's pivot is
   linked at once; the rest only meets documents whose distance from the pivot
   differs by no more than the linking distance. Large regions are cut into
   blocks for this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents, map_documents, small_or_plain
from tillcraft.llm.components import connected_components, written

STEP = np.uint64(0x9E3779B97F4A7C15)
SKETCH_BITS = 22
SKETCH_PARTS = 64


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``words`` words.

    Words are separated by ASCII white space, A-Z count as a-z. A shorter text
    is one shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    count = len(found) - size + 1
    total = hashes[:count].copy()
    for k in range(1, size):
        total = total * STEP + hashes[k:k + count]
    return np.unique(total)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Roughly how many documents hold a shingle, by the low bits of its hash.

    Counts cover all documents; they only decide an order, so shingles that
    share a counter do no harm. Four megabytes whatever the corpus.
    """
    size = 1 << SKETCH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint8)
        for batch in batches:
            for text in batch.column(0):
                at = shingle_set(text.as_py(), words) & np.uint64(size - 1)
                counts[at] += counts[at] < 255
        yield pa.RecordBatch.from_pydict({"part": list(range(SKETCH_PARTS)),
                                          "counts": [c.tobytes() for c in np.split(counts, SKETCH_PARTS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        for part, total in sums.items():
            level = np.minimum(255, 5 * np.log2(1 + total)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [level.tobytes()]})

    schema = "part long, counts binary"
    parts = (docs.select("text").mapInArrow(count, schema).repartition(SKETCH_PARTS // 4, "part")
             .mapInArrow(add, schema).collect())
    if not parts:
        return np.zeros(size, np.uint8)
    return np.frombuffer(b"".join(bytes(r.counts) for r in sorted(parts, key=lambda r: r.part)), np.uint8)


def first_shingles(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles, one of which any set as similar must share."""
    count = len(shingles) + (-percent * len(shingles)) // 100 + 1
    rank = frequencies[shingles & np.uint64(len(frequencies) - 1)]
    order = np.argsort((rank.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)), kind="stable")
    return shingles[order[:count]]


def parity_bits(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each bit of a bitmap.

    Two to four bits per shingle, a power of two in all; see ``fold_bits``.
    """
    size = max(64, 1 << int(2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fold_bits(bits: int, size: int, wanted: int) -> int:
    """The bitmap of ``size`` bits as one of ``wanted`` bits, a smaller power of two."""
    while size > wanted:
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return bits


def near_pivots(percent: int):
    """For documents sorted by group and size: the regions of pivots each may belong to.

    Linked sets of ``a`` and ``b`` shingles differ in ``slack * (a + b)`` at
    most. A region knows its pivot, how far its members lie from it and the size
    of the largest, so a group of any size takes no more memory than its pivots.
    A document names one pivot of those already connected, so that there are at
    most as many links as documents and pivots.
    """
    slack = (100 - percent) / (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, regions = None, []
        for batch in batches:
            links = set()
            for key, doc, size, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if key != group:
                    group, regions = key, []
                own, width = int.from_bytes(raw, "little"), 8 * len(raw)
                folded, at, home, kept, met = own, width, False, [], set()
                for region in regions:
                    bits, bits_width, first, reach, largest = region[1:]
                    if 100 * largest < percent * size:
                        continue  # all that follow are too large as well
                    kept.append(region)
                    if at != bits_width:
                        folded, at = fold_bits(own, width, bits_width), bits_width
                    far = (folded ^ bits).bit_count()
                    if far <= reach + slack * (size + largest):
                        met.add(region[0])
                        if not home and far <= slack * (size + first):
                            home = True
                            region[4:] = max(reach, far), size
                links.update((doc, name) for name in met)
                name = min(met, default=doc)
                if len(met) > 1:
                    for region in kept:
                        if region[0] in met:
                            region[0] = name
                if not home:
                    kept.append([name, own, width, size, 0, size])
                regions = kept
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def linked(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with so many common shingles reach the similarity."""
    return 100 * common >= percent * (size + sizes - common)


def ball_links(percent: int):
    """For rows with a pivot's set: the distance from the pivot."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            near, far = [], []
            for own, other in zip(rows["shingles"], rows["pivot_shingles"]):
                a, b = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                near.append(bool(linked(np.array(common), len(a), np.array(len(b)), percent)))
                far.append(1 - common / (len(a) + len(b) - common))
            yield rows.assign(near=near, distance=far).drop(columns="pivot_shingles")
    return run


def block_links(percent: int):
    """For one block: links of its queries, each to the smallest linked id it can reach."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "query"]).reset_index(drop=True)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(rows)), sizes)
        shared = held[codes] > 1
        codes, owner = codes[shared], owner[shared]
        own_start = np.searchsorted(owner, np.arange(len(rows) + 1))
        holders = owner[np.argsort(codes, kind="stable")]
        held = np.where(held > 1, held, 0)
        start = np.cumsum(held) - held
        distance = rows["distance"].to_numpy()
        near = rows["near"].to_numpy(bool)
        label = np.where(near, near.argmax(), np.arange(len(rows)))
        for i in np.flatnonzero(rows["query"]):
            mine = codes[own_start[i]:own_start[i + 1]]
            many = held[mine]
            at = np.repeat(start[mine] - np.cumsum(many) + many, many) + np.arange(many.sum())
            common = np.bincount(holders[at], minlength=len(rows))
            common[i] = sizes[i]  # also what no other row of the block holds
            window = np.abs(distance - distance[i]) <= 1 - percent / 100 + 1e-9
            found = np.unique(label[linked(common, sizes[i], sizes, percent) & window])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[label]}).query("a != b").drop_duplicates()
    return run


def join_similar(docs: DataFrame, percent: int = 75, words: int = 5, block: int = 2000) -> DataFrame:
    """Documents of ``docs`` (``doc_id``, ``text``) with the components of their links.

    Two documents link when the shingles they share are at least ``percent``
    in a hundred of those that either has. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id that links reach. A document without
    words, or with a null text, has no shingle and is linked with nothing.
    Rows with a null ``doc_id`` are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    frequencies = shingle_frequencies(docs, words)

    def make_first():
        def work(ids, texts):
            sets = [shingle_set(t, words) for t in texts]
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets],
                    "same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bits": [parity_bits(s) for s in sets],
                    "first": [first_shingles(s, frequencies, percent).view(np.int64) if len(s) else None
                              for s in sets]}
        return work

    sets = written(map_documents(docs, ["doc_id", "text"],
                                 "doc_id long, n_shingles long, same binary, bits binary, first array<long>", make_first),
                   "shingles")
    # Equal sets are one node from here on, the smallest id.
    nodes = sets.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("id"))
    firsts = sets.join(small_or_plain(nodes.select("id")), sets.doc_id == F.col("id"), "left_semi")
    first_size = F.col("n_shingles") - F.ceil(2 * percent * F.col("n_shingles") / (100 + percent)) + 1
    entries = (firsts.select("doc_id", "n_shingles", first_size.alias("first_size"), F.posexplode("first").alias("at", "pivot"))
               .select("pivot", "doc_id", "n_shingles", (F.col("at") < F.col("first_size")).alias("early")))
    # Whoever has no partner of fitting size next to it leaves; groups of the same documents count once.
    by_size = Window.partitionBy("pivot").orderBy("n_shingles", "doc_id")
    smaller = F.last(F.when(F.col("early"), F.col("n_shingles")), ignorenulls=True).over(
        by_size.rowsBetween(Window.unboundedPreceding, -1))
    fits = lambda small, large: F.coalesce(100 * small >= percent * large, F.lit(False))
    groups = (entries.withColumns({"smaller": smaller, "larger": F.lead("n_shingles").over(by_size)})
              .where(fits(F.col("smaller"), F.col("n_shingles")) | (F.col("early") & fits(F.col("n_shingles"), F.col("larger"))))
              .select(F.bit_xor(F.xxhash64("doc_id")).over(Window.partitionBy("pivot")).alias("group"), "doc_id").distinct())
    edges = written(groups.join(sets.select("doc_id", "n_shingles", "bits"), "doc_id")
                    .select("group", "doc_id", "n_shingles", "bits")
                    .repartition("group").sortWithinPartitions("group", "n_shingles", "doc_id")
                    .mapInArrow(near_pivots(percent), "a long, b long").distinct(), "regions")
    regions = written(connected_components(edges).withColumnRenamed("component", "region"), "regions")

    def make_sets():
        return lambda ids, texts: {"id": ids, "shingles": [shingle_set(t, words).tobytes() for t in texts]}

    wanted = docs.join(small_or_plain(regions.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
    members = written(map_documents(wanted, ["doc_id", "text"], "id long, shingles binary", make_sets)
                      .join(regions, "id"), "members")
    pivots = members.where("id = region").select("region", F.col("shingles").alias("pivot_shingles"))
    placed = written(members.join(pivots, "region").select("id", "region", "shingles", "pivot_shingles")
                     .mapInPandas(ball_links(percent), "id long, region long, shingles binary, near boolean, distance double"),
                     "placed")
    # Two documents have been compared as soon as one is the pivot.
    blocks = placed.groupBy("region").agg(
        F.count("*").alias("documents"),
        F.ceil(F.count("*") / block).cast("int").alias("targets"),
        F.ceil(F.count_if(~F.col("near")) / block).cast("int").alias("queries")).where("queries > 0 and documents > 2").drop("documents")
    parts = placed.join(small_or_plain(written(blocks, "blocks")), "region")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    tasks = (parts.select("*", own("targets").alias("t"), spread("queries").alias("q"), F.lit(False).alias("query"))
             .unionByName(parts.where("not near")
                          .select("*", own("queries").alias("q"), spread("targets").alias("t"), F.lit(True).alias("query"))))
    found = (tasks.select("region", "q", "t", "id", "shingles", "near", "distance", "query")
             .repartition("region", "q", "t").groupBy("region", "q", "t").applyInPandas(block_links(percent), "a long, b long"))
    links = placed.where("near and id != region").select(F.col("id").alias("a"), F.col("region").alias("b"))
    joined = connected_components(written(links.unionByName(found), "links"))
    classes = nodes.join(joined, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "same").join(classes, "same", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components over all documents: five-word shingles, similarity 0.75."""
    return join_similar(documents(spark, root))
