"""CSV records over several lines, read in parallel, and damaged ones among them."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, duck
from tillcraft.schemas import REVIEWS
from tillcraft.sources import csv as csv_source
from tillcraft.sources import ingest_csv, read_table, write_csv_table


@pytest.fixture
def small_parts(spark):
    """Files are read by many tasks each, so that records cross the borders."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def schema_of(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def test_records_equal_those_of_a_sequential_reader(spark, tmp_path, small_parts):
    draw = random.Random(4)
    rows = []
    for file in range(3):
        own = [(file * 1000 + i, "".join(draw.choice('ab ,"\n\r') for _ in range(draw.randrange(40))), i) for i in range(60)]
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\r\n" if file == 1 else "\n", quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([("id", "text", "n")] + own)
        (tmp_path / f"{file}.csv").write_bytes(out.getvalue().encode())
        rows += own
    got, quarantine = ingest_csv(spark, str(tmp_path), schema_of(spark, "id int, text string, n int"))
    assert sorted(tuple(r) for r in got.collect()) == rows and quarantine.count() == 0


def test_lines_that_are_records_are_parsed_as_they_are_read(spark, tmp_path, small_parts, monkeypatch):
    monkeypatch.setattr(csv_source, "_read_lines", None)
    rows = "".join(f'{i},"t, ""{i}""",{i}\n' for i in range(50))
    # Made-up damage in the second file: a field is missing.
    (tmp_path / "a.csv").write_text("id,text,n\n\n" + rows)
    (tmp_path / "b.csv").write_bytes(("id,text,n\n" + rows + "1,2\n").replace("\n", "\r\n").encode())
    got, quarantine = ingest_csv(spark, str(tmp_path), schema_of(spark, "id int, text string, n int"))
    assert sorted(tuple(r) for r in got.collect()) == sorted([(i, f't, "{i}"', i) for i in range(50)] * 2)
    assert [tuple(r) for r in quarantine.collect()] == [("1,2", "does not fit the schema")]


def test_carriage_returns_stay_where_the_header_has_none(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a,b\n1,x\r\n2,y\n")
    rows, _ = ingest_csv(spark, str(tmp_path), schema_of(spark, "a int, b string"))
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "x\r"), (2, "y")]


# Made-up damage: each stands alone in quarantine, and the records around it stay.
DAMAGED = ["1,2", "x,two,3", '7,"a text\nover lines, and a comma",3,4', '8,"never\ncloses\n,1']


def test_damaged_records_are_kept_whole_and_apart(spark, tmp_path, small_parts):
    good = "".join(f'{i},"line one\n""{i}"", two",{i}\n' for i in range(20))
    (tmp_path / "a.csv").write_text("id,text,n\n" + good + DAMAGED[0] + "\n" + good + DAMAGED[1] + "\n" + DAMAGED[2] + "\n" + good + DAMAGED[3])
    rows, quarantine = ingest_csv(spark, str(tmp_path), schema_of(spark, "id int, text string, n int"))
    assert sorted(tuple(r) for r in rows.collect()) == sorted([(i, f'line one\n"{i}", two', i) for i in range(20)] * 3)
    assert sorted(r.line for r in quarantine.collect()) == sorted(DAMAGED)


@pytest.mark.parametrize("longest", [20, csv_source.LONGEST_RECORD])
def test_quote_that_never_closes_hides_no_later_record(spark, tmp_path, longest):
    (tmp_path / "a.csv").write_text('a,b\n1,x\n2,"y\n3,z\n4,"p\nq"\n5,"k"\n6,"m\nn\no"\n7,v\n')
    rows, quarantine = ingest_csv(spark, str(tmp_path), schema_of(spark, "a int, b string"), longest)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, "x"), (3, "z"), (4, "p\nq"), (5, "k"), (6, "m\nn\no"), (7, "v")]
    assert [r.line for r in quarantine.collect()] == ['2,"y']


def test_files_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n")
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv").write_text("a,b\n\n1,\n\n")
    rows, quarantine = ingest_csv(spark, str(tmp_path), schema_of(spark, "a int, b string"))
    assert [tuple(r) for r in rows.collect()] == [(1, None)] and quarantine.count() == 0


PROFILE_SQL = """
SELECT 'review_id' AS column_name, 'bigint' AS type, count(*) AS rows, count(*) - count(review_id) AS nulls,
       count(DISTINCT review_id) AS distinct_values, min(review_id)::VARCHAR AS min_value, max(review_id)::VARCHAR AS max_value
FROM reviews
UNION ALL
SELECT 'rating', 'bigint', count(*), count(*) - count(rating), count(DISTINCT rating), min(rating)::VARCHAR, max(rating)::VARCHAR
FROM reviews
UNION ALL
SELECT 'review_text', 'string', count(*), count(*) - count(review_text), count(DISTINCT review_text), min(review_text), max(review_text)
FROM reviews
"""


def test_types_are_found_from_all_values(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path)
    reviews = read_table(spark, root, "reviews")
    write_csv_table(reviews, f"{out}/reviews")
    rows, _ = ingest_csv(spark, f"{out}/reviews")
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "bigint", "bigint", "bigint", "string", "timestamp"]
    typed = rows.select(*(F.col(f.name).cast(f.dataType) for f in REVIEWS))
    assert typed.exceptAll(reviews).count() == 0 and reviews.exceptAll(typed).count() == 0
    texts = reviews.select(F.col("review_id").cast("string"), F.col("rating").cast("string"), "review_text")
    profile = csv_source.profile_columns(texts)
    assert_same_rows(profile, duck(root), PROFILE_SQL)


def test_types_by_hand(spark):
    rows = [("1", "1", "-9", "x", None, "2025-03-01T09:30:00.000000Z"), ("20", "1.50", "9223372036854775808", "", None, None), ("3", None, "10", "1", None, None)]
    got = {r.column_name: tuple(r)[1:] for r in csv_source.profile_columns(
        spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")).collect()}
    assert got["a"] == ("bigint", 3, 0, 3, "1", "20")
    assert got["b"] == ("double", 3, 1, 2, "1", "1.50")
    assert got["c"] == ("double", 3, 0, 3, "-9", "9223372036854775808")
    assert got["d"] == ("string", 3, 0, 3, "", "x")
    assert got["e"] == ("string", 3, 3, 0, None, None)
    assert got["f"][0] == "timestamp"


def test_columns_are_profiled_one_by_one(spark):
    """A column with very many values does not share its counts with the others."""
    texts = spark.createDataFrame([("1", "x"), ("2", "x")], "a string, b string")
    plan = csv_source.profile_columns(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "Union" in plan
