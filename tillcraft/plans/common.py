"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcraft.functions import item_label
from tillcraft.operators.baskets import purchases
from tillcraft.operators.cleaning import clean_transactions
from tillcraft.operators.sales import sales_master
from tillcraft.sources import has_table, read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def valid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales (one typed row per sale) under ``root``: as table
    ``valid_sales`` if they were written there, else from the raw feed."""
    if has_table(spark, root, "valid_sales"):
        return read_table(spark, root, "valid_sales")
    return clean_transactions(table(spark, root, "transactions"))


def joined_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales joined to known shoppers and products."""
    return sales_master(valid_sales(spark, root), table(spark, root, "shoppers"),
                        table(spark, root, "products"))


def labelled_joined_sales(spark: SparkSession, root: str) -> DataFrame:
    """Joined sales with the item label of their product."""
    return joined_sales(spark, root).withColumn("item", item_label("category", "style_tag"))


def purchases_of(spark: SparkSession, root: str) -> DataFrame:
    return purchases(valid_sales(spark, root), table(spark, root, "products"))
