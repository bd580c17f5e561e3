"""Phrases whose words belong together, the best of every language.

A phrase of two or three words scores ``a * a / (l * r)``: its own count
against the counts of its two parts, at the cut where this is lowest. The
search is best-first branch and bound. How often a beginning occurs bounds the
score of all that grows from it: no phrase that starts with ``x y`` scores above
``f(x y) / f(x)``, nor one that ends with ``y z`` above ``f(y z) / f(z)``. Each
pass over the texts grows the beginnings whose bound reaches a threshold, and
the threshold falls until a language has enough phrases above it. What was not
grown by then cannot be among them, ties included.

Tasks learn which beginnings to grow from a bitmap of fixed size. Where two
phrases share a bit, one is counted without need; results stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents, small_or_plain
from tillcraft.llm.components import written

# A-Z becomes a-z, a tab a blank, and every mark that ends a piece of text a full stop.
# In UTF-8 none of these bytes is part of another character.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
COUNT_SCHEMA = "lang string, phrase string, slot long, a long"

# The bitmap has 2^27 bits (16 MB): one per word, or four per pair of words.
BITMAP_BITS = 1 << 27
KNOWN, OPENS, CLOSES, STRONG = range(4)
SCALE = 1_000_000


class Vocabulary(dict):
    """Numbers of words in order of appearance. Number 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def numbers(self, text: str, part: int = 1 << 20) -> Iterator[np.ndarray]:
        """A text's words by number, in parts that divide no word, and a final end."""
        raw, start = text.encode().translate(PLAIN).replace(b".", b" . "), 0
        while start < len(raw):
            end = raw.find(b" ", start + part)
            end = end if end >= 0 else len(raw)
            yield np.fromiter(map(self.__getitem__, raw[start:end].split()), np.int64)
            start = end
        yield np.zeros(1, np.int64)


def has_bit(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def count_lot(lang: str, ids: np.ndarray, words: list[bytes], size: int, bitmap: np.ndarray | None) -> pa.RecordBatch:
    """Counts of the phrases of ``size`` words in ``ids`` that the bitmap asks for."""
    used = np.flatnonzero(np.bincount(ids, minlength=len(words))[1:]) + 1
    names, prefix = np.zeros(len(words), np.uint64), lang.encode() + b"\0"
    names[used] = [xxhash.xxh3_64_intdigest(prefix + words[i]) for i in used.tolist()]
    if size == 1:
        n = np.bincount(ids, minlength=len(words))[used]
        parts, slots = [used], (names[used] % np.uint64(BITMAP_BITS)).astype(np.int64)
    else:
        counted = np.zeros(len(words), bool)
        counted[used] = has_bit(bitmap, (names[used] % np.uint64(BITMAP_BITS)).astype(np.int64)) if size == 2 else True
        at = np.flatnonzero(counted[ids[:-1]] & counted[ids[1:]])
    if size == 2:
        pairs, n = np.unique(ids[at] * len(words) + ids[at + 1], return_counts=True)
        parts = list(divmod(pairs, len(words)))
        slots = pair_slots(names[parts[0]], names[parts[1]])
    if size == 3:
        slots = pair_slots(names[ids[at]], names[ids[at + 1]]) * 4
        known, opens, closes, strong = (has_bit(bitmap, slots + f) for f in (KNOWN, OPENS, CLOSES, STRONG))
        head = np.flatnonzero(at[1:] == at[:-1] + 1)
        tail = head + 1
        first = at[head[opens[head] & closes[tail] | strong[head] & known[tail] | known[head] & strong[tail]]]
        found, which = np.unique(ids[first] * len(words) + ids[first + 1], return_inverse=True)
        triples, n = np.unique(which * len(words) + ids[first + 2], return_counts=True)
        pair, last = divmod(triples, len(words))
        parts, slots = [*divmod(found[pair], len(words)), last], np.zeros(len(triples), np.int64)
    texts = pa.array(words, pa.binary()).cast(pa.string())
    phrase = [texts.take(pa.array(part)) for part in parts]
    phrase = pc.binary_join_element_wise(*phrase, " ") if size > 1 else phrase[0]
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrase, pa.array(slots), pa.array(n)],
                                      ["lang", "phrase", "slot", "a"])


def pair_slots(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places of pairs of words in the bitmap, four bits each."""
    return (((first * np.uint64(0x9E3779B97F4A7C15)) ^ last) % np.uint64(BITMAP_BITS // 4)).astype(np.int64)


def counting(size: int, bitmap: np.ndarray | None, lot: int):
    """For batches of ``lang`` and ``text``: phrase counts, summed up over about ``lot`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, tokens = Vocabulary(), {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                for ids in vocabulary.numbers(text.as_py()):
                    held.setdefault(lang.as_py(), []).append(ids)
                    tokens += len(ids)
                if tokens >= lot:
                    for key, parts in held.items():
                        yield count_lot(key, np.concatenate(parts), list(vocabulary), size, bitmap)
                    vocabulary, held, tokens = Vocabulary(), {}, 0
        for key, parts in held.items():
            yield count_lot(key, np.concatenate(parts), list(vocabulary), size, bitmap)
    return run


def count_phrases(texts: DataFrame, size: int, bitmap: np.ndarray | None = None, lot: int = 500_000) -> DataFrame:
    """Counts over all texts. Tasks sum them up lot by lot; most phrases are rare,
    so summing once more before the shuffle would save next to nothing."""
    return (texts.select("lang", "text").mapInArrow(counting(size, bitmap, lot), COUNT_SCHEMA)
            .repartition("lang", "phrase").groupBy("lang", "phrase", "slot").agg(F.sum("a").alias("a")))


def bitmap_of(rows: DataFrame, bit: Column) -> np.ndarray:
    """A bitmap with the given bits set; at most 16 MB reach the driver."""
    parts = (rows.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts:
        start = (row.part - 1) * len(row.bits)
        bitmap[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def ratio(a: str, b: str, l: str, r: str) -> Column:
    """``floor(1000000 * a * b / (l * r))``, exact beyond 64 bits."""
    return F.expr(f"({SCALE} * cast({a} as decimal(38,0)) * {b}) div (cast({l} as decimal(38,0)) * {r})")


def score_pairs(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs with the counts of their words, their score, and the bounds for longer phrases."""
    left = words.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = words.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r"))
    return (pairs.withColumns({"first": F.split("phrase", " ")[0], "last": F.split("phrase", " ")[1]})
            .join(left, ["lang", "first"]).join(right, ["lang", "last"])
            .withColumns({"score": ratio("a", "a", "l", "r"), "opens": ratio("a", "1", "l", "1"),
                          "closes": ratio("a", "1", "r", "1")}))


def thresholds(pairs: DataFrame, goal: int) -> DataFrame:
    """Per language the score that ``goal`` pairs reach, 0 where fewer exist.

    Scores are whole numbers up to a million, which bounds the window.
    """
    higher = Window.partitionBy("lang").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return (pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
            .withColumn("reached", F.sum("n").over(higher))
            .groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= goal, F.col("score"))), F.lit(0)).alias("threshold")))


def score_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words at the cut that scores lowest; of equal ones the first."""
    word = F.split("phrase", " ")
    head = pairs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("f_head"), F.col("l").alias("f_first"))
    tail = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("f_tail"), F.col("r").alias("f_last"))
    one, two = ratio("a", "a", "f_first", "f_tail"), ratio("a", "a", "f_head", "f_last")
    return (triples.withColumns({"head": F.concat_ws(" ", word[0], word[1]), "tail": F.concat_ws(" ", word[1], word[2])})
            .join(head, ["lang", "head"]).join(tail, ["lang", "tail"])
            .withColumns({"score": F.least(one, two), "l": F.when(one <= two, F.col("f_first")).otherwise(F.col("f_head")),
                          "r": F.when(one <= two, F.col("f_tail")).otherwise(F.col("f_last"))}))


def best_phrases(docs: DataFrame, wanted: int = 2000, least: int = 10, covered: int = 50) -> DataFrame:
    """The ``wanted`` best phrases of two or three words per language.

    Takes ``text`` and ``lang`` (null: ``und``); words are runs without blanks, and
    phrases do not cross punctuation or line breaks. A phrase must occur
    ``least`` times, and a pair drops out if a phrase of three words around it
    occurs at least ``covered`` percent as often. Returns ``lang``, ``rank``, ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of its parts, the language's words
    ``n``, and ``score`` in millionths. Null and empty texts have no words, and
    languages without such phrases no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("length(text) > 0")
    words = written(count_phrases(texts, 1), "words")
    frequent = words.where(F.col("a") >= least)
    pairs = count_phrases(texts, 2, bitmap_of(frequent, F.col("slot"))).where(F.col("a") >= least)
    pairs = written(score_pairs(frequent, pairs), "pairs")

    columns = ["lang", "phrase", "a", "l", "r", "score"]
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    growing, goal, settled = pairs, 4 * wanted, []
    while True:
        bounds = written(thresholds(growing, goal), "bounds")
        known = growing.join(F.broadcast(bounds), "lang") if bounds.count() < 10_000 else growing.join(bounds, "lang")
        flags = F.array(F.lit(KNOWN), F.when(F.col("opens") >= F.col("threshold"), OPENS),
                        F.when(F.col("closes") >= F.col("threshold"), CLOSES),
                        F.when(F.col("score") >= F.col("threshold"), STRONG))
        flagged = known.select("slot", F.explode(F.array_compact(flags)).alias("flag"))
        bitmap = bitmap_of(flagged, F.col("slot") * 4 + F.col("flag"))
        open_texts = texts.join(small_or_plain(bounds.select("lang")), "lang", "left_semi")
        triples = written(score_triples(count_phrases(open_texts, 3, bitmap).where(F.col("a") >= least), growing), "triples")
        around = (triples.select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
        found = (known.where("score >= threshold").join(around, ["lang", "phrase"], "left")
                 .where(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True))).select(*columns)
                 .unionByName(triples.join(bounds, "lang").where("score >= threshold").select(*columns)))
        found = written(found.withColumn("rank", F.row_number().over(best).cast("long"))
                        .where(F.col("rank") <= wanted), "phrases")
        enough = found.groupBy("lang").agg(F.max("rank").alias("found"))
        ended = written(bounds.join(enough, "lang", "left")
                        .select("lang", F.expr(f"threshold = 0 or coalesce(found, 0) >= {wanted}").alias("ended")), "ended")
        settled.append(found.join(ended.where("ended").select("lang"), "lang", "left_semi"))
        still_open = ended.where("not ended").select("lang")
        if still_open.isEmpty():
            break
        growing, goal = written(growing.join(still_open, "lang", "left_semi"), "growing"), goal * 16
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    total = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return result.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of every language in ``documents``."""
    return best_phrases(documents(spark, root))
