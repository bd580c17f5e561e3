"""Every stage of the corpus pipeline on made-up documents, odd rows among them."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"question{i}" for i in range(20))
KEY = "Zx81kQ0p77LmNv24TtRs"


def story(i, size=60):
    return " ".join(f"tale{i}n{k}" for k in range(size))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark items (all made up)."""
    texts = {i: story(i) + (" vile vermin" * 3 if i % 4 == 1 else " kind people" * 3) for i in range(200)}
    texts |= {300: story(300), 301: story(300), 302: story(300) + " end", 310: story(310) + " " + ITEM + " " + story(311),
              320: story(320) + f" key {KEY} done", 330: story(330, 20_000), 340: None, 341: "", 342: " \n", None: story(350)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{(i or 0) % 5}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 1)) for i in range(0, 200)], "doc_id long, quality int, toxic int").write.parquet(
        folder + "/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    return folder, texts


def removed(before, after):
    return {r.doc_id for r in before.collect()} - {r.doc_id for r in after.collect()}


def test_each_stage_removes_what_it_should(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(folder + "/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert removed(docs, stages["toxicity"](spark, docs, folder)) == {i for i in range(200) if i % 4 == 1}
    assert removed(docs, stages["near_copies"](spark, docs, folder)) == {301, 302}
    assert removed(docs, stages["decontamination"](spark, docs, folder)) == {310}
    clean = {r.doc_id: r.text for r in stages["secrets"](spark, docs, folder).collect()}
    assert clean == texts | {320: texts[320].replace(KEY, "[secret]")}
    packed = stages["packing"](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)


def test_pipeline_packs_what_all_stages_keep(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert found == {i for i in texts if i is None or not (i < 200 and i % 4 == 1)} - {301, 302, 310}


def test_stages_take_an_empty_table(spark, corpus):
    folder, _ = corpus
    none = spark.read.parquet(folder + "/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
