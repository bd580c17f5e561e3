"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length byte windows; each filter
keeps its strongest answer in the window, and a softmax layer turns these into
language probabilities. The network is trained in numpy on labelled text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.llm.common import bounded_sample, documents, id_fold, map_documents

UNDETERMINED = "und"


def byte_windows(text: str, size: int) -> np.ndarray:
    """The text's UTF-8 bytes as rows of ``size``; the last is filled with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    rows = max(1, -(-len(data) // size))
    out = np.zeros(rows * size, dtype=np.uint8)
    out[:len(data)] = data
    return out.reshape(rows, size)


class ByteConvNet:
    """Byte embedding, filters of several widths, max pooling, softmax.

    The filters of all widths lie in one kernel of the greatest width; a
    narrower filter's further weights are held at zero.
    """

    def __init__(self, classes: list[str], widths=(2, 3, 4), filters: int = 16,
                 embedding: int = 8, window: int = 256, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.classes, self.window, self.width = classes, window, max(widths)
        self.mask = np.zeros((self.width * embedding, filters * len(widths)), dtype=np.float32)
        for i, w in enumerate(widths):
            self.mask[:w * embedding, i * filters:(i + 1) * filters] = 1
        normal = lambda *shape: draw.normal(0, 1, shape).astype(np.float32)
        self.parameters = [normal(256, embedding) * np.float32(0.5),
                           normal(*self.mask.shape) * self.mask * np.float32(0.2),
                           np.zeros(self.mask.shape[1], np.float32),
                           normal(self.mask.shape[1], len(classes)) * np.float32(0.1),
                           np.zeros(len(classes), np.float32)]

    def _forward(self, windows: np.ndarray):
        table, kernel, kernel_bias, dense, dense_bias = self.parameters
        embedded = table[windows]
        steps = self.window - self.width + 1
        patches = np.concatenate([embedded[:, k:k + steps] for k in range(self.width)], axis=2)
        answers = patches.reshape(-1, patches.shape[2]) @ kernel
        answers = answers.reshape(len(windows), steps, -1)
        pooled = np.maximum(answers.max(axis=1) + kernel_bias, 0)
        logits = pooled @ dense + dense_bias
        logits -= logits.max(axis=1, keepdims=True)
        return patches, answers, pooled, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        return np.concatenate([self._forward(windows[i:i + batch])[3]
                               for i in range(0, len(windows), batch)])

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        table, kernel, _, dense, _ = self.parameters
        patches, answers, pooled, logs = self._forward(windows)
        n = len(windows)
        d_logits = np.exp(logs)
        d_logits[np.arange(n), labels] -= 1
        d_logits /= n
        d_pooled = (d_logits @ dense.T) * (pooled > 0)
        best = patches[np.arange(n)[:, None], answers.argmax(axis=1)]
        d_kernel = np.einsum("nfd,nf->df", best, d_pooled) * self.mask
        d_best = d_pooled[:, :, None] * kernel.T[None]
        at = answers.argmax(axis=1)
        d_table, size = np.zeros_like(table), table.shape[1]
        for k in range(self.width):
            np.add.at(d_table, windows[np.arange(n)[:, None], at + k],
                      d_best[:, :, k * size:(k + 1) * size])
        return [d_table, d_kernel, d_pooled.sum(0), pooled.T @ d_logits, d_logits.sum(0)]

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64,
            rate: float = 0.005, seed: int = 11) -> None:
        """Adam on the cross-entropy of single windows."""
        draw = np.random.default_rng(seed)
        first = [np.zeros_like(p) for p in self.parameters]
        second = [np.zeros_like(p) for p in self.parameters]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                step += 1
                for p, g, m, v in zip(self.parameters, self._gradients(windows[rows], labels[rows]),
                                      first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability per text, from the mean over all its windows."""
        told = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if told:
            parts = [byte_windows(texts[i], self.window) for i in told]
            stacked = np.concatenate(parts)
            logs = self.log_probabilities(stacked) * (stacked > 0).mean(axis=1, keepdims=True)
            starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
            sizes = np.array([(p > 0).mean(axis=1).sum() for p in parts])
            mean = np.add.reduceat(logs, starts) / np.maximum(sizes, 1e-6)[:, None]
            odds = np.exp(mean - mean.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            for i, row in zip(told, odds):
                languages[i], scores[i] = self.classes[int(row.argmax())], float(row.max())
        return languages, scores


def train_language_model(labelled: DataFrame, bound: int = 2000,
                         windows_each: int = 8) -> ByteConvNet | None:
    """Fit on about ``bound`` rows of (``doc_id``, ``text``, ``lang``).

    ``windows_each`` limits how many windows one text adds to the training.
    None if no row has both a language and a text.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = sorted((r.doc_id, r.lang, r.text) for r in bounded_sample(known, "doc_id", bound).collect())
    if not rows:
        return None
    net = ByteConvNet(sorted({lang for _, lang, _ in rows}))
    windows, labels = [], []
    for _, lang, text in rows:
        part = byte_windows(text, net.window)
        part = part[np.linspace(0, len(part) - 1, min(len(part), windows_each)).astype(int)]
        windows.append(part)
        labels += [net.classes.index(lang)] * len(part)
    net.fit(np.concatenate(windows), np.array(labels))
    return net


def predict_language(docs: DataFrame, net: ByteConvNet | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    Null texts, texts without a letter, and all texts if there was nothing to
    learn from, are ``und`` with score 0.
    """
    def make():
        def work(ids, texts):
            found = net.predict(texts) if net else ([UNDETERMINED] * len(ids), [0.0] * len(ids))
            return {"doc_id": ids, "lang_pred": found[0], "score": found[1]}
        return work

    return map_documents(docs.withColumn("doc_id", F.col("doc_id").cast("long")),
                         ["doc_id", "text"], "doc_id long, lang_pred string, score double", make)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of training."""
    docs = documents(spark, root)
    net = train_language_model(docs.where(id_fold("doc_id", 3) != 1))
    return (predict_language(docs, net)
            .select("doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))
