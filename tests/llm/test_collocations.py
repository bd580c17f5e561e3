"""Best phrases per language, against plain counts of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillcraft.llm import collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, wanted, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= f[part]}
        scored = []
        for p, a in frequent.items():
            if p not in dropped:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out |= {(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:wanted])}
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with frequent phrases, ties, odd marks and a null language."""
    draw = np.random.default_rng(3)
    fixed = ["New York City", "per se", "the Été œuvre", "a|b c", "x y z"]
    rows = [("en", None), (None, ""), ("en", " \t. ,"), (None, "one two. " * 12), ("fr", "seul")]
    for i in range(300):
        words = [f"w{int(w)}" for w in draw.zipf(1.5, 40) if w < 300]
        for _ in range(4):
            words.insert(int(draw.integers(0, len(words) + 1)), fixed[int(draw.integers(0, len(fixed)))])
        rows.append(("en" if i % 3 else "de", "".join(w + str(draw.choice([" ", "  ", "\t", ". ", "\n"], p=[.8, .05, .05, .05, .05]))
                                                      for w in words)))
    return rows


@pytest.mark.parametrize("wanted", [3, 20, 2000])
def test_phrases_match_plain_counts(spark, texts, wanted):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in texts], "lang string, text string, n int")
    got = {tuple(r) for r in collocations.best_phrases(docs.repartition(5), wanted).collect()}
    assert got == plain_phrases(texts, wanted, 10)


def test_long_texts_are_read_in_parts():
    vocabulary = collocations.Vocabulary()
    text = "One two. Été\tfour" * 50
    whole = np.concatenate(list(vocabulary.numbers(text)))
    for part in (1, 7, 100):
        assert (np.concatenate(list(vocabulary.numbers(text, part))) == whole).all()


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_013
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations.ratio("a", "a", "l", "r").alias("s")).first()
    assert row.s == 1_000_000 * a * a // (l * r)


def test_no_documents_give_no_phrases(make_docs):
    assert collocations.best_phrases(make_docs([(1, "a")]).where("false")).count() == 0
