"""Bought-together jobs: labels, baskets, pair counts and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcraft.operators import baskets
from tillcraft.plans.common import labelled_joined_sales, purchases_of, table
from tillcraft.plans.oracle_base import with_joined, with_valid
from tillcraft.session import new_run_dir, saved


def item_labels(spark: SparkSession, root: str) -> DataFrame:
    """Item label of every product."""
    return baskets.item_labels(table(spark, root, "products"))


def purchases_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales of known products with their item label."""
    return purchases_of(spark, root)


def sold_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct labels that sold to known shoppers."""
    return baskets.sold_item_catalog(labelled_joined_sales(spark, root))


def customer_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's sorted set of labels bought."""
    return baskets.customer_baskets(purchases_of(spark, root))


def item_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per unordered label pair, with the smallest such customer."""
    return baskets.pair_counts(purchases_of(spark, root))


def bought_together_report(spark: SparkSession, root: str) -> DataFrame:
    """Top three partner labels of every label, from all purchases."""
    pairs = baskets.pair_counts(purchases_of(spark, root))
    return baskets.recommend(pairs, None, 3, target_col="item")


def recommend_for_items(spark: SparkSession, root: str,
                        targets: Sequence[str] | None = None, top_n: int = 3) -> DataFrame:
    """Top partners of chosen labels (default: all), from known shoppers' baskets.

    Sales become one basket per customer before shoppers are joined, so that
    an account with very many sales is one row there.
    """
    known = baskets.customer_baskets(purchases_of(spark, root)).join(
        table(spark, root, "shoppers").select("customer_id"), "customer_id", "left_semi")
    pairs = baskets.pair_counts_from_baskets(known)
    return baskets.recommend(pairs, targets, top_n, target_col="target")


def recommend_for_customers(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    """For every known shopper, the labels they never bought that go best with their basket.

    The baskets are written once, as pair counts and scores both start from them.
    """
    known = saved(baskets.customer_baskets(purchases_of(spark, root)).join(
        table(spark, root, "shoppers").select("customer_id"), "customer_id", "left_semi"), "recommendation_baskets")
    owned = known.select("customer_id", F.explode("items").alias("item"))
    return baskets.recommend_for_customers(owned, baskets.pair_counts_from_baskets(known), top_n)


def recommendation_backtest(spark: SparkSession, root: str, days: int = 60, top_n: int = 3) -> DataFrame:
    """How often customers bought in the last ``days`` days what earlier sales had suggested.

    Compares recommendations from pairs with the most popular labels, per rank.
    Only the first purchase of a label by a customer matters: it lies either in
    the basket at the cutoff or among what was newly bought after it. These
    first purchases are written once, as every step starts from them.
    """
    bought = (purchases_of(spark, root).groupBy("customer_id", "item")
              .agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
              .join(table(spark, root, "shoppers").select("customer_id"), "customer_id", "left_semi"))
    path = new_run_dir(spark, "recommendation_backtest")
    bought.write.parquet(path)
    bought = spark.read.schema(bought.schema).parquet(path)
    cutoff = F.date_sub(bought.select(F.max("last_day")).scalar(), days)
    labelled = bought.filter("item is not null")
    before = labelled.filter(F.col("first_day") <= cutoff).select("customer_id", "item")
    after = labelled.filter(F.col("first_day") > cutoff).select("customer_id", "item", F.lit(1).alias("hit"))
    tested = after.select("customer_id").distinct()
    pairs = baskets.pair_counts(before)
    tested_baskets = saved(before.join(tested, "customer_id", "left_semi"), "tested_baskets")
    offers = (baskets.recommend_for_customers(tested_baskets, pairs, top_n).drop("score")
              .withColumn("method", F.lit("pairs"))
              .unionByName(baskets.most_popular_missing(before, tested, top_n)
                           .withColumn("method", F.lit("popular"))))
    return (offers.join(after, ["customer_id", "item"], "left").groupBy("method", "rank")
            .agg(F.count("*").alias("offered"), F.count("hit").alias("bought"))
            .withColumn("hit_rate", F.col("bought") / F.col("offered")))


# DuckDB statements computing the same results as the jobs above. Pairs are
# found here by a plain self-join of distinct (customer, item) rows.
_LABEL = "p.category || ' (' || p.style_tag || ')'"

ITEM_LABELS_SQL = f"SELECT product_id, {_LABEL} AS item FROM products p"

_PURCHASES = f"""
, purchases AS (
  SELECT v.transaction_id, v.customer_id, v.product_id, v.sale_date, {_LABEL} AS item
  FROM valid v JOIN products p USING (product_id)
)"""

PURCHASES_WITH_LABELS_SQL = with_valid(_PURCHASES + " SELECT * FROM purchases")

SOLD_ITEM_CATALOG_SQL = with_joined(f"""
, items AS (SELECT DISTINCT category || ' (' || style_tag || ')' AS item FROM master
            WHERE style_tag IS NOT NULL)
SELECT item, CAST(row_number() OVER (ORDER BY item) AS INTEGER) AS position FROM items""")

CUSTOMER_BASKETS_SQL = with_valid(_PURCHASES + """
SELECT customer_id, list_sort(list(DISTINCT item)) AS items,
       CAST(count(DISTINCT item) AS INTEGER) AS n_items
FROM purchases WHERE item IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id""")

_PAIRS = """
, owned AS (SELECT DISTINCT customer_id, item FROM {src}
            WHERE item IS NOT NULL AND customer_id IS NOT NULL),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS customers,
         min(a.customer_id) AS first_customer
  FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.item < b.item
  GROUP BY 1, 2
)"""

ITEM_PAIR_COUNTS_SQL = with_valid(_PURCHASES + _PAIRS.format(src="purchases") +
                                  " SELECT * FROM pairs")

_RANKED = """
, both_ways AS (
  SELECT item_a AS t, item_b AS partner, customers, first_customer FROM pairs
  UNION ALL SELECT item_b, item_a, customers, first_customer FROM pairs
)
SELECT t AS {target}, CAST(rk AS INTEGER) AS rank, partner, customers FROM (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY customers DESC, first_customer, partner) AS rk
  FROM both_ways) WHERE rk <= 3"""

BOUGHT_TOGETHER_REPORT_SQL = with_valid(_PURCHASES + _PAIRS.format(src="purchases") +
                                        _RANKED.format(target="item"))

RECOMMEND_FOR_ITEMS_SQL = with_joined(
    ", labelled AS (SELECT customer_id, category || ' (' || style_tag || ')' AS item FROM master)"
    + _PAIRS.format(src="labelled") + _RANKED.format(target="target"))

_LABELLED = ", labelled AS (SELECT customer_id, sale_date, category || ' (' || style_tag || ')' AS item FROM master)"

# Scores of labels missing from each basket in ``owned``.
_SCORED = """
, both_ways AS (SELECT item_a AS item, item_b AS other, customers FROM pairs
                UNION ALL SELECT item_b, item_a, customers FROM pairs),
scored AS (
  SELECT o.customer_id, b.other AS item, CAST(sum(b.customers) AS BIGINT) AS score
  FROM owned o JOIN both_ways b USING (item)
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_id = o.customer_id AND x.item = b.other)
  GROUP BY 1, 2
),
best AS (SELECT customer_id, CAST(rk AS INTEGER) AS rank, item, score FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item) AS rk FROM scored)
  WHERE rk <= 3)"""

RECOMMEND_FOR_CUSTOMERS_SQL = with_joined(
    _LABELLED + _PAIRS.format(src="labelled") + _SCORED + " SELECT * FROM best")

RECOMMENDATION_BACKTEST_SQL = with_joined(
    _LABELLED + """
, cutoff AS (SELECT max(sale_date) - 60 AS day FROM labelled),
earlier AS (SELECT * FROM labelled WHERE sale_date <= (SELECT day FROM cutoff))"""
    + _PAIRS.format(src="earlier") + _SCORED + """
, later AS (SELECT DISTINCT customer_id, item FROM labelled
            WHERE sale_date > (SELECT day FROM cutoff) AND item IS NOT NULL),
tested AS (SELECT DISTINCT customer_id FROM later ANTI JOIN owned USING (customer_id, item)
           WHERE customer_id IN (SELECT customer_id FROM owned)),
counts AS (SELECT item, count(*) AS n FROM owned GROUP BY item),
popular AS (SELECT customer_id, item,
              row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, item) AS rank
            FROM (SELECT * FROM tested CROSS JOIN counts) ANTI JOIN owned USING (customer_id, item)),
offers AS (
  SELECT 'pairs' AS method, rank, customer_id, item FROM best SEMI JOIN tested USING (customer_id)
  UNION ALL SELECT 'popular', rank, customer_id, item FROM popular WHERE rank <= 3
)
SELECT method, CAST(rank AS INTEGER) AS rank, count(*) AS offered, count(l.item) AS bought,
       count(l.item) / count(*) AS hit_rate
FROM offers o LEFT JOIN later l ON o.customer_id = l.customer_id AND o.item = l.item
GROUP BY 1, 2""")
