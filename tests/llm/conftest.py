import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with an extra column whose name other tables use."""
    def make(texts):
        rows = [(i, t, "en", f"s{i % 4}", len(t or ""), "extra") for i, t in texts]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up rows: null, empty, blank, repeated, accented and long texts."""
    long = " ".join(f"word{i * i % 997}" for i in range(6000))
    return [(1, None), (2, ""), (3, "  \n\t "), (4, "one"), (5, "one"), (6, "Été à l'œuvre 🎈 " * 20),
            (7, long), (8, long), (9, long.replace("word5 ", "changed ")), (10, "a" * 1000), (11, long[3000:9000])]
