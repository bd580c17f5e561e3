"""Toxicity by comparing two class-conditional Kneser-Ney language models.

One model knows the words of toxic texts, the other those of ordinary texts.
Both spell a word letter by letter, each letter given all letters before it,
so that an inflected or compound form that was never seen still takes what is
known of its stem. Each model discounts its own counts and gives what that
frees to a distribution both share: in how many different words a beginning
goes on with a letter, whatever the class. Rare spellings are scored by the
shared part and thus say little about the class. The difference of the two
log-likelihoods per word tells how toxic a text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillcraft.llm.common import documents, id_fold, small_or_plain
from tillcraft.llm.components import written
from tillcraft.sources import read_table

STRETCH = 50
# Words that agree in so many first letters are looked up by the same task.
STEM = 4


def words_of(text: str) -> Column:
    """Different runs of letters in column ``text``, lower-cased, in order of
    appearance (any non-ASCII character counts as a letter)."""
    found = F.split(F.lower(text), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+")
    return F.array_remove(F.array_distinct(found), "")


def start_of(size: int | str) -> Column:
    """Hash of the first ``size`` letters of ``word``; its end counts as one."""
    return F.expr(f"xxhash64(substring(concat(word, '$'), 1, {size}))")


def with_beginnings(words: DataFrame) -> DataFrame:
    """Each row of ``words`` once per beginning of its ``word``.

    ``beginning`` and ``parent``, the same less its last letter, are hashes, so
    that long words take no more room than their letters. A word's end counts
    as a letter, written ``$``. ``stem`` is the beginning's own, of four letters at most.
    """
    return (words.select("*", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("size"))
            .withColumns({"beginning": start_of("size"), "parent": start_of("size - 1"),
                          "stem": start_of(f"least(size, {STEM})")}).drop("size"))


def beginning_counts(labelled: DataFrame) -> DataFrame:
    """Counts of word beginnings in rows of (``text``, ``toxic``).

    Per beginning: its occurrences in either class, each word counted once per
    text, and the number of different words that start so.
    """
    each = (labelled.select("toxic", F.explode(words_of("text")).alias("word"))
            .groupBy("word").agg(F.sum("toxic").alias("toxic"),
                                 F.sum(1 - F.col("toxic")).alias("ordinary")))
    return (with_beginnings(each).groupBy("stem", "beginning", "parent")
            .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                 F.count("*").alias("kinds")))


def log_ratios(counts: DataFrame, discount: float = 0.75, shared_mass: float = 30.0) -> DataFrame:
    """``stem``, ``beginning`` and ``ratio``: what its last letter adds to the
    log-likelihood ratio, toxic to ordinary, of each beginning in ``counts``.

    ``shared_mass`` counts of every beginning go to the shared distribution
    besides what discounting frees. Continuations missing from ``counts`` leave
    theirs to it too, so dropping rare ones only smooths more.
    """
    classes = ("toxic", "ordinary")
    root = F.xxhash64(F.lit(""))
    sums = [F.sum(c).alias(c) for c in (*classes, "kinds")]
    whole = counts.where(F.col("parent") == root).agg(*sums).select(root.alias("beginning"), *classes, "kinds")
    above = (counts.select("beginning", *classes, "kinds").unionByName(whole)
             .toDF("parent", *(f"{c}_above" for c in (*classes, "kinds"))))
    own = {f"{c}_own": F.greatest(F.col(c) - discount, F.lit(0.0)) / (F.col(f"{c}_above") + shared_mass)
           for c in classes}
    siblings = Window.partitionBy("parent")
    shared = F.col("kinds") / F.col("kinds_above")
    chance = [F.col(f"{c}_own") + F.greatest(1 - F.sum(f"{c}_own").over(siblings), F.lit(1e-9)) * shared
              for c in classes]
    return (counts.join(above, "parent").withColumns(own)
            .select("stem", "beginning", F.log(chance[0] / chance[1]).alias("ratio")))


def word_weights(docs: DataFrame, ratios: DataFrame, noise: float = 1.0, most: float = 4.0) -> DataFrame:
    """``word``, as a hash, and ``weight`` of the words in ``docs`` that speak for toxicity.

    A word's ratio is that of its longest known beginning. Words whose ratio is
    under ``noise`` are left out: the many that say nothing would otherwise
    drown the few that do. Ratios over ``most`` count as ``most``.

    The ratios of a stem's own beginnings are summed once per stem. Words and
    longer beginnings then meet where their stem is, so that only words travel,
    not each of their beginnings.
    """
    words = written(docs.select(F.explode(words_of("text")).alias("word")).distinct(), "words")
    stems = words.select(F.expr(f"substring(concat(word, '$'), 1, {STEM})").alias("word")).distinct()
    starts = F.expr("explode(transform(sequence(1, length(word)), n -> xxhash64(substring(word, 1, n))))")
    base = (stems.select(F.xxhash64("word").alias("stem"), starts.alias("beginning"))
            .join(ratios.select("beginning", "ratio"), "beginning").groupBy("stem").agg(F.sum("ratio").alias("ratio")))
    known = (ratios.where("beginning != stem").select("stem", "beginning", "ratio")
             .unionByName(base.select("stem", F.col("stem").alias("beginning"), "ratio")))
    together = (words.select(start_of(STEM).alias("stem"), "word")
                .unionByName(known, allowMissingColumns=True).repartition("stem"))
    size = F.length("word") + 1
    sizes = F.when(F.col("word").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.least(F.lit(STEM), size), size))
    return (together.withColumn("size", F.explode(sizes))
            .select("stem", F.xxhash64("word").alias("word"), F.col("word").isNotNull().alias("asks"), "ratio",
                    F.coalesce("beginning", start_of("size")).alias("beginning"))
            .withColumn("ratio", F.max("ratio").over(Window.partitionBy("stem", "beginning")))
            .where("asks").groupBy("stem", "word").agg(F.sum("ratio").alias("ratio"))
            .where(F.col("ratio") > noise).select("word", F.least("ratio", F.lit(most)).alias("weight")))


def toxic_features(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) with their weight per word
    (``mean``) and that of their most toxic stretch of 50 words (``peak``)."""
    weights = small_or_plain(written(word_weights(docs, ratios), "weights"))
    row = F.xxhash64("doc_id", "text").alias("row")
    words = words_of("text")
    # Equal rows have equal features, so their words are taken once.
    hits = (docs.select(row, words.alias("words"))
            .select("row", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
            .withColumn("word", F.xxhash64("word")).join(weights, "word")
            .select("row", "n", "at", "weight").repartition("row").dropDuplicates(["row", "at"]))
    stretch = Window.partitionBy("row").orderBy("at").rangeBetween(1 - STRETCH, 0)
    found = (hits.withColumn("near", F.sum("weight").over(stretch)).groupBy("row")
             .agg((F.sum("weight") / F.first("n")).alias("mean"), (F.max("near") / STRETCH).alias("peak")))
    return docs.select("doc_id", row).join(found, "row", "left").drop("row").fillna(0.0, ["mean", "peak"])


@dataclass
class ToxicityModel:
    """Log-likelihood ratios as a table, and their calibration to a probability."""

    ratios: DataFrame
    slopes: np.ndarray


def calibrate(x: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method on the features."""
    w = np.zeros(3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 1e-2, 1e-2])
        w += np.linalg.solve(bend, x.T @ (labels - p) - np.array([1e-6, 1e-2, 1e-2]) * w)
    return w


def train_toxicity_model(docs: DataFrame, labels: DataFrame, least: int = 5,
                         calibration: int = 3000, calm: int = 10) -> ToxicityModel | None:
    """Count words over every labelled document and derive the two models.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. The model keeps all beginnings seen ``least`` times or more, as
    a table. About ``calibration`` labelled texts, a quarter at most, are not
    counted but calibrate the score, beside ``calm`` ordinary texts without a
    toxic word: where few labels are known, a text that nothing speaks against
    is not taken for toxic. None unless both classes have words.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(0.25, calibration / max(1, known.count()))
    aside = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    texts = docs.where("text is not null").select("doc_id", "text")
    counted = texts.join(small_or_plain(known.where(~aside)), "doc_id")
    counts = written(beginning_counts(counted).where(F.col("toxic") + F.col("ordinary") >= least), "beginnings")
    most = counts.agg(F.max("toxic"), F.max("ordinary")).first()
    if not most[0] or not most[1]:
        return None
    ratios = written(log_ratios(counts), "ratios")
    held = known.where(aside)
    rows = sorted(tuple(r) for r in toxic_features(texts.join(small_or_plain(held), "doc_id").select("doc_id", "text"), ratios)
                  .join(small_or_plain(held), "doc_id").select("doc_id", "toxic", "mean", "peak").collect())
    x = np.array([(1.0, mean, peak) for _, _, mean, peak in rows] + [(1.0, 0.0, 0.0)] * calm)
    return ToxicityModel(ratios, calibrate(x, np.array([toxic for _, toxic, _, _ in rows] + [0] * calm)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row.

    Texts without words are scored as if every word were unknown; without a
    model every row scores 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    base, mean, peak = map(float, model.slopes)
    value = base + mean * F.col("mean") + peak * F.col("peak")
    return toxic_features(docs, model.ratios).select("doc_id", (1 / (1 + F.exp(-value))).alias("score"))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").where(id_fold("doc_id", 5) != 0)
    return (score_toxicity(docs, train_toxicity_model(docs, labels))
            .select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
