"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are measures of the line itself and of
the lines before and after it; a transition weight couples neighbouring labels.
The forward-backward marginals of the lines, weighted by line length, average
into the document's quality.
"""

from __future__ import annotations

import math
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm.common import (bounded_sample, documents, id_fold, map_documents,
                                  small_or_plain)
from tillcraft.sources import read_table

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
SYMBOLS = "".join(c for c in string.punctuation if c not in ".,;:'\"-()?!").encode()
MARKS = b".,;:'\"-()?!"
SPACE = string.whitespace.encode()
FEATURES = 9


def line_features(line: str) -> tuple[float, ...]:
    """Length, shares of upper case, digits, symbols and marks, word length,
    and how far words repeat at once or within the line."""
    data = line.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0.0,) * FEATURES
    solid = len(data.translate(None, SPACE))
    share = lambda which: (solid - len(data.translate(None, SPACE + which))) / solid
    same = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return (1.0, math.log1p(len(data)) / 8, share(UPPER), share(DIGITS), 3 * share(SYMBOLS),
            3 * share(MARKS), min(3.0, solid / len(words) / 8), same,
            1 - len(set(words)) / len(words))


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it."""
    before, after = np.zeros_like(rows), np.zeros_like(rows)
    before[1:], after[:-1] = rows[:-1], rows[1:]
    return np.hstack([rows, before, after])


class LineField:
    """The conditional random field; label 1 is a good line."""

    def __init__(self):
        self.weights = np.zeros(3 * FEATURES)
        self.moves = np.zeros((2, 2))
        self.wordless = 0.5

    def marginals(self, scores: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Per document each line's probability of being good, and the expected
        number of each move between neighbouring labels.

        ``scores`` holds the lines' log-odds. Documents of similar length run
        side by side; a document's padding lies after its last line.
        """
        good: list[np.ndarray] = [np.zeros(0)] * len(scores)
        moved = np.zeros((2, 2))
        step = np.exp(self.moves)
        sizes = np.array([len(s) for s in scores])
        for level in np.unique(np.frexp(sizes)[1]):
            rows = np.flatnonzero((np.frexp(sizes)[1] == level) & (sizes > 0))
            if not len(rows):
                continue
            longest = sizes[rows].max()
            local = np.zeros((longest, len(rows), 2))
            for j, i in enumerate(rows):
                local[:sizes[i], j, 1] = scores[i]
            local = np.exp(local - local.max(axis=2, keepdims=True))
            forward, backward = np.empty_like(local), np.ones_like(local)
            forward[0] = local[0] / local[0].sum(axis=1, keepdims=True)
            for t in range(1, longest):
                forward[t] = (forward[t - 1] @ step) * local[t]
                forward[t] /= forward[t].sum(axis=1, keepdims=True)
            for t in range(longest - 2, -1, -1):
                b = (local[t + 1] * backward[t + 1]) @ step.T
                inside = (t + 1 < sizes[rows])[:, None]
                backward[t] = np.where(inside, b / b.sum(axis=1, keepdims=True), 1.0)
                pair = forward[t][:, :, None] * step * (local[t + 1] * backward[t + 1])[:, None, :]
                pair /= pair.sum(axis=(1, 2), keepdims=True)
                moved += (pair * inside[:, :, None]).sum(axis=0)
            both = forward * backward
            share = both[:, :, 1] / both.sum(axis=2)
            for j, i in enumerate(rows):
                good[i] = share[:sizes[i], j]
        return good, moved

    def fit(self, lines: list[np.ndarray], labels: np.ndarray, rounds: int = 150,
            rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adam on the mean log-likelihood; a document's label holds for its lines."""
        stacked = np.concatenate(lines)
        ends = np.cumsum([len(x) for x in lines])[:-1]
        wanted = np.repeat(labels, [len(x) for x in lines]).astype(float)
        seen = np.zeros((2, 2))
        for x, y in zip(lines, labels):
            seen[int(y), int(y)] += len(x) - 1
        memory = np.zeros((2, len(self.weights) + 4))
        for k in range(1, rounds + 1):
            good, moved = self.marginals(np.split(stacked @ self.weights, ends))
            slope = np.append(stacked.T @ (wanted - np.concatenate(good)),
                              (seen - moved).ravel()) / len(stacked)
            slope -= decay * np.append(self.weights, self.moves.ravel())
            memory[0] += 0.1 * (slope - memory[0])
            memory[1] += 0.01 * (slope ** 2 - memory[1])
            change = rate * (memory[0] / (1 - 0.9 ** k)) / (np.sqrt(memory[1] / (1 - 0.99 ** k)) + 1e-8)
            self.weights += change[:-4]
            self.moves += change[-4:].reshape(2, 2)

    def quality(self, texts: list[str | None]) -> list[float]:
        """Length-weighted mean of the lines' probabilities; ``wordless`` without any word."""
        lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
        shapes = [with_neighbours(np.array([line_features(x) for x in d]).reshape(-1, FEATURES))
                  for d in lines]
        good, _ = self.marginals([s @ self.weights for s in shapes])
        return [float(np.average(g, weights=[len(x) for x in d])) if d else self.wordless
                for g, d in zip(good, lines)]


def train_line_field(labelled: DataFrame) -> LineField | None:
    """Fit on the given rows of (``doc_id``, ``text``, ``quality``).

    Texts without words have no lines; the share of good ones among them, drawn
    towards that of all texts by one text's weight, becomes their score.
    """
    rows = sorted((r.doc_id, r.quality, r.text or "") for r in labelled.collect())
    lines, labels, wordless = [], [], []
    for _, quality, text in rows:
        found = [line_features(x) for x in text.split("\n") if x.strip()]
        if found:
            lines.append(with_neighbours(np.array(found)))
            labels.append(quality)
        else:
            wordless.append(quality)
    if not rows:
        return None
    field = LineField()
    field.wordless = (sum(wordless) + sum(r[1] for r in rows) / len(rows)) / (len(wordless) + 1)
    if lines:
        field.fit(lines, np.array(labels))
    return field


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """Texts of about ``bound`` labelled documents; the labels are sampled
    before the join, so that no text is shuffled."""
    known = bounded_sample(labels.where(F.col(label).isNotNull()).select("doc_id", label),
                           "doc_id", bound)
    return (docs.select("doc_id", "text")
            .join(small_or_plain(known), "doc_id"))


def score_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row.

    Null, empty and blank texts score as such texts were labelled; without a
    model every row scores 0.5.
    """
    def make():
        return lambda ids, texts: {
            "doc_id": ids, "score": field.quality(texts) if field else [0.5] * len(ids)}

    return map_documents(docs.withColumn("doc_id", F.col("doc_id").cast("long")),
                         ["doc_id", "text"], "doc_id long, score double", make)


def document_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out of training."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").where(id_fold("doc_id", 4) != 2)
    field = train_line_field(labelled_sample(docs, labels, "quality", 3000))
    return (score_quality(docs, field)
            .select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
