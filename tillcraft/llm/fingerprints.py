"""Document fingerprints by I-Match over several randomised lexicons.

Words that are neither common nor rare carry what a document is about. A
fingerprint keeps the document's terms within a band of inverse document
frequency, sorts them, and hashes them once per lexicon, each a fixed random
part of all terms. An edit only changes the hashes of lexicons that hold an
edited term, so the share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcraft.llm.common import map_documents

TERM_BITS = 20
PARTS = 64
NO_TERM = "-" * 8
# Lexicons take one term in so many: small ones tell distant likeness, large
# ones near likeness, for short and long documents.
LEXICONS = tuple(np.repeat([8, 32, 128, 512], 16).tolist())


def terms_of(text: str | None) -> np.ndarray:
    """Sorted hashes of the different words, in lower case, of a text."""
    words = set((text or "").lower().encode("utf-8", "replace").split())
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))


def term_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and how many there are.

    Terms are counted by the low bits of their hash over all documents; the few
    that share a counter are taken as one. Eight megabytes whatever the corpus.
    """
    size = 1 << TERM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(size, np.uint32), 0
        for batch in batches:
            for text in batch.column(0):
                counts[terms_of(text.as_py()) & np.uint64(size - 1)] += 1
            total += batch.num_rows
        yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "total": [total] + [0] * (PARTS - 1),
                                          "counts": [c.tobytes() for c in np.split(counts, PARTS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        totals: dict[int, int] = {}
        for batch in batches:
            for part, total, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
                totals[part] = totals.get(part, 0) + total
        for part in sums:
            yield pa.RecordBatch.from_pydict({"part": [part], "total": [totals[part]], "counts": [sums[part].tobytes()]})

    schema = "part long, total long, counts binary"
    rows = sorted(docs.select("text").mapInArrow(count, schema).repartition(PARTS // 4, "part")
                  .mapInArrow(add, schema).collect(), key=lambda r: r.part)
    if not rows:
        return np.zeros(size, np.int64), 0
    return np.frombuffer(b"".join(bytes(r.counts) for r in rows), np.int64), sum(r.total for r in rows)


class Lexicon:
    """The band of terms to keep, and the random parts of it."""

    def __init__(self, counts: np.ndarray, total: int, band: tuple[float, float] = (2.0, 7.0)):
        low, high = (total * math.exp(-idf) for idf in reversed(band))
        self.inside = (counts >= low) & (counts <= high)
        draw = np.random.default_rng(17)
        self.keys = draw.integers(0, 1 << 63, len(LEXICONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.limits = np.array([(1 << 32) // n for n in LEXICONS], dtype=np.uint64)

    def fingerprint(self, text: str | None) -> str:
        """Eight hexadecimal digits per lexicon, or dashes where it keeps no term.

        A text without a term in the band keeps all its terms.
        """
        terms = terms_of(text)
        kept = terms[self.inside[terms & np.uint64(len(self.inside) - 1)]]
        kept = kept if len(kept) else terms
        chosen = ((kept[None, :] * self.keys[:, None]) >> np.uint64(32)) < self.limits[:, None]
        return "".join(xxhash.xxh32_hexdigest(kept[row].tobytes()) if some else NO_TERM
                       for row, some in zip(chosen, chosen.any(axis=1)))


def add_fingerprints(docs: DataFrame, texts: dict[str, str], lexicon: Lexicon) -> DataFrame:
    """``docs`` with each text column of ``texts`` replaced by its fingerprint
    under the given name.

    Equal texts have equal fingerprints; null counts as empty.
    """
    kept = [c for c in docs.columns if c not in texts]

    def make():
        def run(*columns) -> dict:
            # Columns may share texts, such as those of neighbouring rows.
            different = dict.fromkeys(text for column in columns[len(kept):] for text in column)
            found = {text: lexicon.fingerprint(text) for text in different}
            return dict(zip(kept, columns)) | {
                name: [found[text] for text in column] for name, column in zip(texts.values(), columns[len(kept):])}
        return run

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                        *(f"`{name}` string" for name in texts.values())])
    return map_documents(docs, [*kept, *texts], schema, make)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of equal hashes among the lexicons that keep a term of either
    document; 1 for equal fingerprints."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    places = F.array(*[F.lit(8 * i + 1) for i in range(len(LEXICONS))])
    pairs = F.transform(places, lambda p: F.struct(F.substring(one, p, 8).alias("a"), F.substring(other, p, 8).alias("b")))
    some = F.filter(pairs, lambda x: (x["a"] != NO_TERM) | (x["b"] != NO_TERM))
    same = F.size(F.filter(some, lambda x: x["a"] == x["b"]))
    return F.when(one == other, 1.0).otherwise(same / F.greatest(F.size(some), F.lit(1)))
