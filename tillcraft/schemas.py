"""Declared schemas of the raw retail tables. Types are never inferred."""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(12, 2)
RATE = DecimalType(7, 4)
LINE_MONEY = DecimalType(18, 2)
TOTAL_MONEY = DecimalType(28, 2)

SHOPPERS = StructType([
    StructField("customer_id", LongType()),
    StructField("age", IntegerType()),
    StructField("gender", StringType()),
    StructField("city", StringType()),
    StructField("persona", StringType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("category", StringType()),
    StructField("style_tag", StringType()),
    StructField("base_price", MONEY),
])

TRANSACTIONS = StructType([
    StructField("transaction_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("date", StringType()),
    StructField("time", StringType()),
    StructField("quantity", IntegerType()),
    StructField("total_amount_paid", MONEY),
    StructField("discount_applied", StringType()),
    StructField("loaded_at", TimestampType()),
])

REVIEWS = StructType([
    StructField("review_id", LongType()),
    StructField("transaction_id", LongType()),
    StructField("product_id", LongType()),
    StructField("rating", IntegerType()),
    StructField("review_text", StringType()),
    StructField("submitted_at", TimestampType()),
])

LEXICON = StructType([
    StructField("word", StringType()),
    StructField("kind", StringType()),
    StructField("polarity", DoubleType()),
    StructField("subjectivity", DoubleType()),
    StructField("intensity", DoubleType()),
])

TABLE_SCHEMAS = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "transactions": TRANSACTIONS,
    "reviews": REVIEWS,
    "lexicon": LEXICON,
}

CLEAN_SALES = StructType([
    StructField("transaction_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("sale_date", DateType()),
    StructField("time", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_paid", MONEY),
    StructField("discount", RATE),
    StructField("revenue", LINE_MONEY),
])
