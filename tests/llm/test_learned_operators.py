"""Operators that learn, by how well they do on rows held out of training."""

import itertools

import numpy as np

from tests.helpers import data_dir
from tillcraft.llm import fingerprints, language, line_quality, toxicity


def held_out_accuracy(scored, truth):
    rows = scored.where("held_out").join(truth, "doc_id").toPandas()
    return (rows.iloc[:, -2] == rows.iloc[:, -1]).mean()


def labels(spark, name):
    return spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").select("doc_id", name)


def test_quality_on_held_out_documents(spark):
    scored = line_quality.document_quality(spark, data_dir("sf0.1"))
    assert held_out_accuracy(scored.select("doc_id", "held_out", "predicted"), labels(spark, "quality")) > 0.98


def test_toxicity_on_held_out_documents(spark):
    rows = (toxicity.document_toxicity(spark, data_dir("sf0.1")).where("held_out")
            .join(labels(spark, "toxic"), "doc_id").toPandas())
    assert rows.predicted[rows.toxic == 1].mean() > 0.85
    assert rows.predicted[rows.toxic == 0].mean() < 0.02


def test_toxicity_sees_how_long_words_end(spark, make_docs):
    # Made-up words that differ after their eighth letter only.
    endings = ("hood", "fool")
    docs = make_docs([(i, f"the neighbour{endings[i % 2]} of street x{i}") for i in range(200)]).select("doc_id", "text")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()}
    assert len(scores) == 200 and all((scores[i] > 0.5) == (i % 2 == 1) for i in scores)


def test_few_labels_do_not_make_every_text_toxic(spark, make_docs):
    docs = make_docs([(i, f"{'vile' if i % 2 else 'kind'} words of street x{i}") for i in range(16)]).select("doc_id", "text")
    labels = spark.createDataFrame([(i, i % 2) for i in range(16)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()
    assert len(rows) == 16 and all(r.score < 0.5 for r in rows if r.doc_id % 2 == 0)


def test_line_marginals_equal_a_sum_over_all_labelings():
    draw = np.random.default_rng(3)
    field = line_quality.LineField()
    field.moves = draw.normal(size=(2, 2))
    scores = [draw.normal(size=n) for n in (1, 4, 6, 7)]
    good, _ = field.marginals(scores)
    for own, found in zip(scores, good):
        weights = {y: np.exp(own @ np.array(y) + sum(field.moves[a, b] for a, b in zip(y, y[1:])))
                   for y in itertools.product((0, 1), repeat=len(own))}
        wanted = sum(w * np.array(y) for y, w in weights.items()) / sum(weights.values())
        assert np.allclose(found, wanted)


def test_texts_without_words_score_as_they_were_labelled(spark):
    # Made-up labels: texts without words are good, most others are not.
    rows = [(i, None if i % 2 else " ", 1) for i in range(6)] + [(10 + i, "x 1 ## x x", 0) for i in range(6)]
    field = line_quality.train_line_field(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    assert field.quality([None, "", "\n \t"]) == [6.5 / 7] * 3 and field.quality(["x 1 ## x x"])[0] < 0.5


def test_network_equals_a_plain_convolution():
    net = language.ByteConvNet(["a", "b", "c"], widths=(2, 3), filters=2, embedding=3, window=12)
    windows = np.random.default_rng(6).integers(0, 256, (3, 12)).astype(np.uint8)
    table, kernel, bias, dense, dense_bias = net.parameters
    for window, found in zip(windows, net.log_probabilities(windows)):
        pooled = []
        for f in range(4):
            width = 2 if f < 2 else 3
            answers = [sum(float(table[window[at + k]] @ kernel[3 * k:3 * k + 3, f]) for k in range(width))
                       for at in range(12 - 3 + 1)]
            pooled.append(max(0.0, max(answers) + bias[f]))
        logits = np.array(pooled) @ dense + dense_bias
        assert np.allclose(found, logits - np.log(np.exp(logits).sum()), atol=1e-4)
    assert net.predict(["½ ² Ⅳ 12", "é"])[0][0] == "und" != net.predict(["é"])[0][0]


def test_language_on_held_out_documents(spark):
    truth = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").select("doc_id", "lang")
    scored = language.document_languages(spark, data_dir("sf0.1"))
    assert held_out_accuracy(scored.select("doc_id", "held_out", "lang_pred"), truth) > 0.98


def test_odd_rows_have_defined_results(make_docs, odd_texts, spark):
    docs = make_docs(odd_texts)
    quality = {r.doc_id: r.score for r in line_quality.score_quality(docs, line_quality.LineField()).collect()}
    assert len(quality) == len(odd_texts) and quality[1] == quality[2] == quality[3] == 0.5
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.train_toxicity_model(docs.drop("toxic"), none) is None
    net = language.train_language_model(docs)
    found = {r.doc_id: r.lang_pred for r in language.predict_language(docs, net).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[7] == "en"


def test_fingerprints_follow_likeness(make_docs, odd_texts):
    words = [f"w{i}" for i in range(300)]
    near, far = words[:299] + ["other"], words[:150] + [f"v{i}" for i in range(150)]
    docs = make_docs(odd_texts + [(20 + i, " ".join(w)) for i, w in enumerate((words, near, far))]).select("doc_id", "text")
    lexicon = fingerprints.Lexicon(*fingerprints.term_frequencies(docs), band=(0.0, 99.0))
    made = fingerprints.add_fingerprints(docs, {"text": "f"}, lexicon)
    rows = {r.doc_id: r.f for r in made.collect()}
    assert rows[7] == rows[8] and rows[1] == rows[2] and rows[4] == rows[5]
    one = made.where("doc_id = 20").selectExpr("f as one")
    alike = {r.doc_id: r.near for r in made.join(one).select("doc_id", fingerprints.likeness("one", "f").alias("near")).collect()}
    assert alike[20] == 1.0 > alike[21] > alike[22] > 0.0
