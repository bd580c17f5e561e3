"""Sales feed cleaning: collapse repeats to the latest version, validate, quarantine.

The feed carries exact double deliveries and restatements (the same
transaction_id arriving again later with changed values). Rows that share
transaction_id and loaded_at are identical, so "the row with the latest
loaded_at" is well defined and the result does not depend on row order,
partitioning or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions import percent_fraction, strict_iso_date
from tillcraft.schemas import LINE_MONEY, TOTAL_MONEY

RAW_COLUMNS = ["transaction_id", "customer_id", "product_id", "date", "time", "quantity",
               "total_amount_paid", "discount_applied", "loaded_at"]

CLEAN_COLUMNS = ["transaction_id", "customer_id", "product_id", "sale_date", "time", "quantity",
                 "unit_paid", "discount", "revenue"]

# Validation rules in the order they are checked; a rejected sale is filed
# under the first rule it fails.
REJECTION_REASONS = ["null_customer_id", "null_product_id", "bad_date", "bad_quantity",
                     "null_amount", "bad_discount"]


def latest_rows(tx: DataFrame, with_first_seen: bool = False) -> DataFrame:
    """One raw row per transaction_id: the one with the latest loaded_at.

    ``with_first_seen`` also keeps the earliest loaded_at of the sale as
    ``first_loaded_at``. Repeats are rare (a few percent), so a map-side
    partial aggregate would
    barely shrink the shuffle; the rows are hash-partitioned by
    transaction_id instead (the same single shuffle) and the aggregation
    then runs wholly in parallel, however few input splits there are.
    """
    others = [c for c in tx.columns if c != "transaction_id"]
    aggs = [F.max_by(F.struct(*others), F.col("loaded_at")).alias("_row")]
    extra = []
    if with_first_seen:
        aggs.append(F.min("loaded_at").alias("first_loaded_at"))
        extra = ["first_loaded_at"]
    return (tx.repartition("transaction_id").groupBy("transaction_id").agg(*aggs)
              .select("transaction_id", *[F.col("_row")[c].alias(c) for c in others], *extra))


def rejection_reason(df: DataFrame, sale_date: Column | None = None, discount: Column | None = None) -> Column:
    """First failed rule for a raw row, or NULL when the row is valid.

    ``sale_date`` and ``discount`` are the typed columns, where there are any already.
    """
    sale_date = strict_iso_date("date") if sale_date is None else sale_date
    discount = percent_fraction("discount_applied") if discount is None else discount
    q = F.col("quantity")
    return (F.when(F.col("customer_id").isNull(), "null_customer_id")
             .when(F.col("product_id").isNull(), "null_product_id")
             .when(sale_date.isNull(), "bad_date")
             .when(q.isNull() | (q < 1), "bad_quantity")
             .when(F.col("total_amount_paid").isNull(), "null_amount")
             .when(discount.isNull(), "bad_discount"))


def with_rejection_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", rejection_reason(rows))


def to_clean_sale(rows: DataFrame) -> DataFrame:
    """Typed clean columns from raw rows already known to be valid."""
    return rows.select(
        "transaction_id", "customer_id", "product_id",
        strict_iso_date("date").alias("sale_date"),
        "time", "quantity",
        F.col("total_amount_paid").alias("unit_paid"),
        percent_fraction("discount_applied").alias("discount"),
        (F.col("quantity") * F.col("total_amount_paid")).cast(LINE_MONEY).alias("revenue"))


def split_valid(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split latest rows into (valid clean sales, quarantined raw rows + reason)."""
    checked = with_rejection_reason(latest)
    valid = to_clean_sale(checked.filter(F.col("reason").isNull()))
    quarantine = checked.filter(F.col("reason").isNotNull())
    return valid, quarantine


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Valid sales: one typed row per transaction_id whose latest row passes
    every rule, with exact revenue = quantity x unit_paid."""
    return split_valid(latest_rows(tx))[0]


def quarantined_transactions(tx: DataFrame) -> DataFrame:
    """Latest rows that fail validation, with the first failed rule."""
    return split_valid(latest_rows(tx))[1]


def transaction_rejections(tx: DataFrame) -> DataFrame:
    """Number of rejected sales per first failed rule (reasons that occur)."""
    return (quarantined_transactions(tx).groupBy("reason")
            .agg(F.count("*").alias("sales")))


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """Latest raw version of each sale, unvalidated, with copy and version counts.

    Two aggregations, first per (transaction_id, loaded_at), which
    collapses exact copies, then per transaction_id. Hash-partitioning by
    transaction_id once serves both, so there is a single shuffle. No group
    is ever collected into a list, so a hot id stays cheap.
    """
    others = [c for c in RAW_COLUMNS if c not in ("transaction_id", "loaded_at")]
    per_version = (tx.repartition("transaction_id").groupBy("transaction_id", "loaded_at")
                     .agg(F.any_value(F.struct(*others)).alias("_row"),
                          F.count("*").alias("_n")))
    return (per_version.groupBy("transaction_id")
            .agg(F.max_by(F.struct(F.col("_row"), F.col("loaded_at")), F.col("loaded_at")).alias("_l"),
                 F.sum("_n").alias("copies"),
                 F.count("*").alias("versions"))
            .select("transaction_id", *[F.col("_l._row")[c].alias(c) for c in others],
                    F.col("_l.loaded_at").alias("loaded_at"), "copies", "versions"))


def load_counts(tx: DataFrame) -> DataFrame:
    """Row accounting of a cleaning run: read = kept + superseded + quarantined."""
    latest = with_rejection_reason(latest_rows(tx))
    per_id = latest.agg(F.count("*").alias("ids"),
                        F.count_if(F.col("reason").isNull()).alias("kept"),
                        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    rows_read = tx.select(F.count("*")).scalar()
    return per_id.select(F.lit("transactions").alias("table_name"),
                         rows_read.alias("rows_read"),
                         F.col("kept").alias("rows_kept"),
                         (rows_read - F.col("ids")).alias("rows_superseded"),
                         F.col("quarantined").alias("rows_quarantined"))


def revenue_revisions(tx: DataFrame) -> DataFrame:
    """Monthly revenue as each month-end report knew it, with what changed since the last.

    A sale changes only in reports of months in which a version of it arrived.
    Those changes are summed per report and month of sale; a running total over
    the few sums of a month of sale gives its revenue, which then stands until
    the next report that changes it.
    """
    month = lambda c: F.date_format(c, "yyyy-MM")
    rows = tx.filter("loaded_at is not null").withColumn("report_month", month("loaded_at"))
    others = [c for c in RAW_COLUMNS if c != "transaction_id"]
    known = (rows.repartition("transaction_id").groupBy("transaction_id", "report_month")
             .agg(F.max_by(F.struct(*others), "loaded_at").alias("_row"))
             .select("transaction_id", "report_month", "_row.*"))
    valid = rejection_reason(known).isNull()
    state = known.select("transaction_id", "report_month", F.when(valid, F.struct(
        month(strict_iso_date("date")).alias("month"),
        (F.col("quantity") * F.col("total_amount_paid")).cast(TOTAL_MONEY).alias("revenue"))).alias("now"))
    before = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("report_month"))
    none = F.lit(0).cast(TOTAL_MONEY)
    part = lambda sale, sign, new: F.struct(
        sale["month"].alias("month"), F.lit(sign).alias("sales"), (sale["revenue"] * sign).alias("revenue"),
        F.when(new, sale["revenue"]).otherwise(none).alias("from_new"))
    now, was = F.col("now"), F.col("was")
    changes = (state.withColumn("was", before)
               .select("report_month", F.inline(F.array(part(now, 1, was.isNull()), part(was, -1, F.lit(False)))))
               .filter("month is not null").groupBy("report_month", "month")
               .agg(*[F.sum(c).alias(c) for c in ("sales", "revenue", "from_new")]))
    reports = rows.select("report_month").distinct().withColumn(
        "nth", F.row_number().over(Window.orderBy("report_month")))
    of_month = Window.partitionBy("month").orderBy("nth")
    last = reports.select(F.max("nth")).scalar()
    standing = (changes.join(reports, "report_month")
                .select("month", "nth", "from_new", F.col("revenue").alias("change"),
                        F.sum("sales").over(of_month).alias("sales"), F.sum("revenue").over(of_month).alias("revenue"),
                        (F.coalesce(F.lead("nth").over(of_month), last + 1) - 1).alias("until"))
                .filter("sales > 0")
                .withColumn("at", F.explode(F.sequence("nth", "until"))))
    fresh = F.col("at") == F.col("nth")
    money = lambda c: F.when(fresh, c).otherwise(none).cast(TOTAL_MONEY)
    return (standing.join(reports.select(F.col("nth").alias("at"), "report_month"), "at")
            .select("report_month", "month", "sales", F.col("revenue").cast(TOTAL_MONEY).alias("revenue"),
                    money(F.col("from_new")).alias("from_new"),
                    money(F.col("change") - F.col("from_new")).alias("from_restated")))
