"""Streams that keep what each customer bought.

Both read the changes that the sales stream writes. Sales per customer and day are
the running sums of a stream, in its checkpoint. Baskets are a table keyed by
customer, to which every epoch adds the baskets it changed; no step handles
customers one by one.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from tillcraft.operators import baskets
from tillcraft.schemas import TOTAL_MONEY
from tillcraft.streaming.feed import CHANGE, TOTAL_RATE, read_stream, run_stream, write_once
from tillcraft.streaming.keyed_table import KeyedTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Months before and after all others, in text order.
EARLIER, NEVER = "", "~"


@contextmanager
def state_on_disk(spark: SparkSession):
    """State with a row per customer and day can outgrow memory, so RocksDB keeps it."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def signed_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_stream(spark, f"{out_dir}/changes", CHANGE).where("sign != 0")


def run_rfm(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bring recency, frequency, spending and mean discount per customer up to date.

    When a last purchase is withdrawn, the latest day that still has sales takes
    its place.
    """
    sums = signed_changes(spark, out_dir).groupBy("customer_id", "sale_date").agg(
        F.sum("sign").alias("sales"), F.sum(F.col("sign") * F.col("revenue")).cast(TOTAL_MONEY).alias("revenue"),
        F.sum(F.col("sign") * F.col("discount")).cast(TOTAL_RATE).alias("discount"))
    folder = f"{out_dir}/rfm_days"
    with state_on_disk(spark):
        run_stream(sums, lambda days, epoch: write_once(days.withColumn("epoch", F.lit(epoch).cast("long")), folder, epoch),
                   f"{out_dir}/rfm_checkpoint", "update")
    written = spark.read.schema(StructType(sums.schema.fields).add("epoch", "long")).option("recursiveFileLookup", "true").parquet(folder)
    days = (written.groupBy("customer_id", "sale_date").agg(F.max_by(F.struct("sales", "revenue", "discount"), "epoch").alias("d"))
            .select("customer_id", "sale_date", "d.*").where("sales > 0"))
    # A day still has sales if its changes do not cancel out.
    changes = spark.read.schema(CHANGE).option("recursiveFileLookup", "true").parquet(f"{out_dir}/changes")
    latest = changes.groupBy("sale_date").agg(F.sum("sign").alias("sales")).where("sales > 0").select(F.max("sale_date")).scalar()
    return (days.groupBy("customer_id")
            .agg(F.max("sale_date").alias("last_day"), F.sum("sales").alias("frequency"),
                 F.sum("revenue").cast(TOTAL_MONEY).alias("monetary"), F.sum("discount").alias("discount"))
            .select("customer_id", F.datediff(latest, "last_day").cast("int").alias("recency"), "frequency", "monetary",
                    (F.col("discount").cast("double") / F.col("frequency")).alias("avg_discount")))


def basket_spans(sold: DataFrame, held: DataFrame) -> DataFrame:
    """Baskets of the customers in ``sold``: from which month to which they held each item.

    ``sold`` has the signed ``sales`` per customer, item and month of arrival, ``held`` the
    baskets as they stood. What was held before is there since ``EARLIER``, and what
    remains in the basket until ``NEVER``.
    """
    before = (held.select("customer_id", F.explode("spans").alias("s")).where(F.col("s.until") == NEVER)
              .select("customer_id", "s.item", F.lit(EARLIER).alias("month"), "s.sales"))
    item = Window.partitionBy("customer_id", "item")
    by_month = item.orderBy("month")
    spans = (sold.select("customer_id", "item", "month", "sales").unionByName(before)
             .withColumns({"now": F.sum("sales").over(by_month), "total": F.sum("sales").over(item)})
             .where("(now > 0) != (now - sales > 0)")
             .withColumn("until", F.coalesce(F.lead("month").over(by_month), F.lit(NEVER))).where("now > 0"))
    return spans.groupBy("customer_id").agg(F.collect_list(
        F.struct("item", F.col("month").alias("since"), "until", F.col("total").alias("sales"))).alias("spans"))


def changed_pairs(spans: DataFrame) -> DataFrame:
    """By how many customers each pair of items changed per month.

    Two items are bought together while both are in the basket. Only pairs with an
    item that came or went are looked at.
    """
    moved = "({0}.since != '' or {0}.until != '~')"
    both = (spans.select("spans", F.explode(F.expr(f"filter(spans, s -> {moved.format('s')})")).alias("a"))
            .select("a", F.explode("spans").alias("b"))
            .where(f"a.item < b.item or (a.item > b.item and not {moved.format('b')})")
            .selectExpr("least(a.item, b.item) as item_a", "greatest(a.item, b.item) as item_b",
                        "greatest(a.since, b.since) as since", "least(a.until, b.until) as until").where("since < until"))
    return (both.selectExpr("item_a", "item_b", "inline(array(struct(since as month, 1 as change), struct(until as month, -1 as change)))")
            .where(~F.col("month").isin(EARLIER, NEVER))
            .groupBy("month", "item_a", "item_b").agg(F.sum("change").alias("change")).where("change != 0"))


def run_baskets(spark: SparkSession, out_dir: str, products: DataFrame) -> None:
    """Bring baskets and the number of customers per pair of items up to date."""
    table, held = pair_table(spark, out_dir), basket_table(spark, out_dir)
    labels = baskets.item_labels(products).where("item is not null")

    def commit(changes: DataFrame, epoch: int) -> None:
        name = f"{epoch:09d}"
        sold = changes.join(labels, "product_id").groupBy("customer_id", "item", "month").agg(F.sum("sign").alias("sales"))
        held.merge(basket_spans(sold, held.rows_for(sold)).withColumn("epoch", F.lit(epoch).cast("long")), name)
        pair = Window.partitionBy("item_a", "item_b").orderBy("month")
        rows = (changed_pairs(held.batch(name)).withColumns({"so_far": F.sum("change").over(pair), "pair": pair_key()})
                .join(table.read().select("pair", F.col("customers").alias("old")), "pair", "left")
                .select("pair", F.col("month").alias("epoch"), "item_a", "item_b", "change",
                        (F.coalesce("old", F.lit(0)) + F.col("so_far")).alias("customers"),
                        F.concat(F.lit(f"{name} "), "month").alias("version")))
        table.merge(write_once(rows, f"{out_dir}/pair_changes", epoch), name)

    run_stream(signed_changes(spark, out_dir), commit, f"{out_dir}/basket_checkpoint")


def pair_key():
    return F.to_json(F.array("item_a", "item_b"))


def pair_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """The current number of customers per pair of items."""
    schema = StructType.fromDDL("pair string, epoch string, item_a string, item_b string, change long, customers long, version string")
    return KeyedTable(spark, f"{out_dir}/pairs", schema, "pair", "version")


def basket_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    schema = StructType.fromDDL("customer_id long, spans array<struct<item: string, since: string, until: string, sales: long>>, epoch long")
    return KeyedTable(spark, f"{out_dir}/baskets", schema, "customer_id", "epoch")


def pair_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """How the pair counts changed, per month of arrival (``epoch``).

    A month may have come in several micro-batches; its changes are summed.
    """
    rows = (spark.read.schema(pair_table(spark, out_dir).schema).option("recursiveFileLookup", "true")
            .parquet(f"{out_dir}/pair_changes"))
    return (rows.groupBy("epoch", "item_a", "item_b")
            .agg(F.sum("change").alias("change"), F.max_by("customers", "version").alias("customers")).where("change != 0"))


def pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pair counts with the smallest customer, from the baskets as they stand."""
    current = F.expr(f"transform(filter(spans, s -> s.until = '{NEVER}'), s -> s.item)")
    return baskets.pair_counts_from_baskets(
        basket_table(spark, out_dir).read().select("customer_id", current.alias("items")).where("size(items) > 1"))
