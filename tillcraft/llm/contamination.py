"""Benchmark items inside documents, found by a MinHash containment search.

An item is short and a document may be long, so their Jaccard similarity says
little; what counts is how much of the item the document contains. Items are
partitioned by size, and each keeps as its sketch its smallest shingle hashes,
so many that a document with the wanted share of the item must hold one of
them. Documents that meet a sketch are then checked on all shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents, small_or_plain
from tillcraft.llm.components import written
from tillcraft.sources import read_table

WORDS = 5
NOT_WORD = r"[^\p{L}\p{N}]+"


def words_of(text: str) -> Column:
    """Runs of letters and digits in column ``text``, in lower case."""
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def shingle_rows(texts: DataFrame, key: str, shorter: Sequence[int] = ()) -> DataFrame:
    """``key`` and ``shingle``, the hash of each run of five words in ``text``.

    A text of fewer words is one shingle; one without words has none. Runs of
    the sizes in ``shorter`` are shingles too.
    """
    runs = F.arrays_zip(F.col("w").alias("w1"), *[F.slice("w", k, F.greatest(F.size("w") - k + 1, F.lit(0))).alias(f"w{k}")
                                                  for k in range(2, WORDS + 1)])
    placed = (texts.where("text is not null").select(key, words_of("text").alias("w"))
              .select(key, (F.size("w") < WORDS).alias("short"), F.posexplode(runs).alias("at", "run")))
    first = lambda size: F.xxhash64(*[f"run.w{k}" for k in range(1, size + 1)])
    whole = F.when(F.expr("run.w5 is not null or (short and at = 0)"), first(WORDS))
    if not shorter:
        return placed.select(key, whole.alias("shingle")).where("shingle is not null")
    sizes = [F.when(F.col(f"run.w{size}").isNotNull(), first(size)) for size in shorter]
    return placed.select(key, F.explode(F.array_compact(F.array(whole, *sizes))).alias("shingle"))


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """For ``items`` (``item_id``, ``shingle``, ``n``): the sketch of each.

    All items of a size partition, up to twice as large as its smallest, keep
    as many hashes as its largest could miss, and one more.
    """
    upper = F.pow(F.lit(2.0), F.ceil(F.log2("n")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    return (items.withColumn("rank", rank)
            .where(F.col("rank") <= F.floor(upper * (1 - containment)) + 1).select("item_id", "shingle"))


def find_contained(docs: DataFrame, items: DataFrame, containment: float = 0.75) -> DataFrame:
    """Items of which a document holds at least the share ``containment``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, how
    many of them the document has (``n_shared``) and their ratio. An item of
    fewer than five words is found where its words follow one another. Rows
    with a null id or text, and items without words, match nothing.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    sizes = items.select(F.size(words_of("text")).alias("n")).where(F.col("n").between(1, WORDS - 1)).distinct()
    shorter = sorted(r.n for r in sizes.collect())
    shingles = shingle_rows(items.where("item_id is not null"), "item_id").distinct()
    sized = shingles.withColumn("n", F.count("*").over(Window.partitionBy("item_id"))).persist()
    sketches = small_or_plain(item_sketches(sized, containment))
    met = written(shingle_rows(docs, "doc_id", shorter).join(sketches, "shingle").select("doc_id").distinct(), "met")
    held = (shingle_rows(docs.join(small_or_plain(met), "doc_id", "left_semi"), "doc_id", shorter)
            .join(small_or_plain(sized), "shingle").distinct())
    return (held.groupBy("doc_id", "item_id").agg(F.first("n").alias("n_shingles"), F.count("*").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= containment))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return find_contained(documents(spark, root), read_table(spark, root, "benchmark"))
