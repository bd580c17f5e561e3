"""Column helpers on hand-made odd values."""

import datetime as dt
from decimal import Decimal

import pytest

from tillcraft.functions import (clip_at_zero, item_label, percent_fraction, satisfaction_pct,
                                 sentiment_label, strict_iso_date)


@pytest.mark.parametrize("text,expected", [
    ("2025-02-28", dt.date(2025, 2, 28)), (" 2025-01-05 ", dt.date(2025, 1, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)), ("2025-02-30", None), ("2025-13-01", None),
    ("0000-01-01", None), ("2025/01/05", None), ("05-01-2025", None), ("20250105", None),
    ("", None), ("N/A", None), (None, None), (" 2025-1-02", None), ("12025-01-02", None), ("-2025-01-02", None), ("9999-12-31", dt.date(9999, 12, 31)),
])
def test_strict_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(strict_iso_date("d")).collect()[0][0] == expected


@pytest.mark.parametrize("text,expected", [
    ("15%", Decimal("0.1500")), (" 15%", Decimal("0.1500")), ("20 %", Decimal("0.2000")),
    ("25% ", Decimal("0.2500")), ("10.0%", Decimal("0.1000")), ("0%", Decimal("0.0000")),
    ("100%", Decimal("1.0000")), ("101%", None), ("0.1", None), ("", None), ("N/A", None),
    ("-5%", None), ("1e1%", None), (None, None), ("5%%", None), ("+5%", None), ("005%", Decimal("0.0500")), ("99999999999%", None),
])
def test_percent_fraction(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(percent_fraction("p")).collect()[0][0] == expected


def test_labels_and_bands(spark):
    df = spark.createDataFrame([("Jacket", "Sport", 0.1, -1.0), ("jacket ", None, 0.11, 0.25),
                                ("Dress", "Casual", -0.11, None)],
                               "c string, s string, score double, x double")
    rows = df.select(item_label("c", "s").alias("item"), sentiment_label("score").alias("label"),
                     satisfaction_pct("x").alias("sat"), clip_at_zero("x").alias("clip")).collect()
    assert [r.item for r in rows] == ["Jacket (Sport)", None, "Dress (Casual)"]
    assert [r.label for r in rows] == ["Neutral", "Positive", "Negative"]
    assert [r.sat for r in rows] == [0.0, 62.5, None]
    assert [r.clip for r in rows] == [0.0, 0.25, None]


def test_lookup_attribute_and_select_features(spark):
    from tillcraft.operators.relational import lookup_attribute, select_features
    facts = spark.createDataFrame([(1, 10), (2, 20)], "id long, product_id long")
    dim = spark.createDataFrame([(10, "Jacket"), (20, "Dress")], "product_id long, category string")
    out = lookup_attribute(facts, dim, "product_id", "category")
    assert sorted((r.id, r.category) for r in out.collect()) == [(1, "Jacket"), (2, "Dress")]
    missing = spark.createDataFrame([(3, 99)], "id long, product_id long")
    with pytest.raises(Exception):
        lookup_attribute(missing, dim, "product_id", "category").collect()
    picked = select_features(out, ["id", "category"], {"category": "cat"})
    assert picked.columns == ["id", "cat"]


def test_percent_is_parsed_at_most_twice(spark):
    """Once to check the value and once to scale it, whatever else looks at the text."""
    texts = spark.createDataFrame([("15%",), ("%",), ("",), (None,), ("101%",), (" 2.5 % ",)], "t string")
    parsed = texts.select(percent_fraction("t").alias("p"))
    assert [None if r.p is None else float(r.p) for r in parsed.collect()] == [0.15, None, None, None, None, 0.025]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") <= 2
