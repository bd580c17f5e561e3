"""Seeded, partition-independent sampling and column synthesis.

Every draw is a uniform value hashed from a seed, a salt and the row key
(see :func:`tillcraft.functions.hashed_uniform`), so the same rows come out
on any cluster, partitioning or rerun, and a different salt gives an
independent column. These operators fill or thin keyed tables at any
scale: synthetic test data, reproducible samples, and what-if variants.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcraft.functions import hashed_uniform, weekday_monday0
from tillcraft.session import ensure_checkpoint


def uniform_int(seed: int, salt: str, key, lo: int, hi: int) -> Column:
    """Integer uniform on lo..hi inclusive."""
    u = hashed_uniform(seed, salt, key)
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int")


def with_uniform(df: DataFrame, key: str, seed: int, salt: str, lo: float, hi: float,
                 integer: bool = True, name: str = "value") -> DataFrame:
    """Add a uniform integer (lo..hi inclusive) or real ([lo, hi)) column."""
    if integer:
        return df.withColumn(name, uniform_int(seed, salt, key, int(lo), int(hi)))
    u = hashed_uniform(seed, salt, key)
    return df.withColumn(name, F.lit(float(lo)) + u * float(hi - lo))


def choice(u: Column, values: Sequence, weights: Sequence[float] | None = None) -> Column:
    """Pick a value by comparing a uniform draw with cumulative weights."""
    if weights is None:
        weights = [1.0] * len(values)
    total = float(sum(weights))
    expr, acc = None, 0.0
    pairs = [(v, w) for v, w in zip(values, weights) if w > 0]
    for i, (v, w) in enumerate(pairs):
        acc += w / total
        if i == len(pairs) - 1:
            expr = F.lit(v) if expr is None else expr.otherwise(F.lit(v))
        else:
            expr = (F.when(u < acc, F.lit(v)) if expr is None else expr.when(u < acc, F.lit(v)))
    return expr


def with_choice(df: DataFrame, key: str, seed: int, salt: str, values: Sequence,
                weights: Sequence[float] | None = None, name: str = "value") -> DataFrame:
    """Add a categorical column drawn with the given weights (uniform by default)."""
    return df.withColumn(name, choice(hashed_uniform(seed, salt, key), values, weights))


def with_conditional_choice(df: DataFrame, key: str, seed: int, salt: str,
                            cases: Sequence[tuple[Column | None, Sequence, Sequence[float]]],
                            name: str = "value") -> DataFrame:
    """Add a categorical column whose weights depend on the row.

    ``cases`` is an ordered list of (condition, values, weights); the first
    condition that holds applies and a ``None`` condition matches every
    row. Rows matching no case get NULL.
    """
    u = hashed_uniform(seed, salt, key)
    expr = None
    for cond, values, weights in cases:
        pick = choice(u, values, weights)
        if cond is None:
            expr = pick if expr is None else expr.otherwise(pick)
            break
        expr = F.when(cond, pick) if expr is None else expr.when(cond, pick)
    return df.withColumn(name, expr)


def with_banded_value(df: DataFrame, key: str, seed: int, salt: str, band_col: str,
                      bands: dict[str, tuple[float, float]], default: tuple[float, float],
                      uplift: Column | None = None, factor: float = 1.3,
                      name: str = "price") -> DataFrame:
    """A value drawn uniformly in the row's band, rounded to 2 places, then
    multiplied by ``factor`` and rounded again where ``uplift`` holds."""
    u = hashed_uniform(seed, salt, key)
    lo = F.lit(float(default[0]))
    hi = F.lit(float(default[1]))
    for band, (b_lo, b_hi) in reversed(list(bands.items())):
        lo = F.when(F.col(band_col) == band, F.lit(float(b_lo))).otherwise(lo)
        hi = F.when(F.col(band_col) == band, F.lit(float(b_hi))).otherwise(hi)
    base = F.round((lo + u * (hi - lo)).cast("decimal(14,4)"), 2)
    value = base
    if uplift is not None:
        value = F.when(uplift, F.round(base * F.lit(factor).cast("decimal(4,2)"), 2)).otherwise(base)
    return df.withColumn(name, value.cast("decimal(12,2)"))


def dense_ids(df: DataFrame, order_by: Sequence[Column], name: str = "dense_id") -> DataFrame:
    """Number rows 1..n without gaps in the given total order, across partitions.

    Rows are range-partitioned by the order and numbered inside each
    partition; the numbered rows are checkpointed once (so both uses below
    see the same partitions, and a lost executor does not renumber), then
    offset by the sizes of the earlier partitions, a table with one row per
    partition. No step moves all rows into one task.
    """
    order = list(order_by)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    ensure_checkpoint(df.sparkSession)
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def sample_exact(df: DataFrame, key: str, seed: int, fraction: float = 0.35,
                 salt: str = "sample", bins: int = 4096, few: int = 10_000) -> DataFrame:
    """Exactly round(fraction x n) rows (half up), without replacement.

    Every row draws a hashed uniform, and those with the smallest draws are kept
    (ties by key), so each is equally likely and the choice depends only on seed
    and keys. No rows are sorted or kept for that: draws are counted per bin, the
    bin in which the last place lies is divided further until it holds a ``few``
    rows, and these give the draw up to which rows pass.
    """
    drawn = df.withColumn("_u", hashed_uniform(seed, salt, key))
    low, width, wanted = 0.0, 1.0, None
    while True:
        inside = (F.col("_u") >= low) & (F.col("_u") < low + width)
        bin_of = F.floor((F.col("_u") - low) / (width / bins))
        counts = {r.bin: r.n for r in drawn.where(inside).groupBy(bin_of.alias("bin")).agg(F.count("*").alias("n")).collect()}
        if wanted is None:
            wanted = int((sum(counts.values()) * Decimal(str(fraction)) + Decimal("0.5")) // 1)
            if wanted == 0:
                return df.limit(0)
        if sum(counts.values()) <= few or width < 1e-12:
            break
        for b in sorted(counts):
            if counts[b] >= wanted:
                break
            wanted -= counts[b]
        # Bin edges are powers of two apart, so that no draw falls between two bins.
        low, width = low + b * (width / bins), width / bins
    here = F.struct(F.col("_u").alias("u"), F.col(key).alias("k"))
    last = drawn.where(inside).select(here.alias("at")).orderBy("at").limit(wanted).agg(F.max("at")).first()[0]
    cut = F.struct(F.lit(last.u).alias("u"), F.lit(last.k).cast(df.schema[key].dataType).alias("k"))
    # Rows that share draw and key are copies; only as many pass as are wanted.
    before, copies = drawn.where(inside).agg(F.count_if(here < cut), F.count_if(here == cut)).first()
    if before + copies == wanted:
        return drawn.where(here <= cut).drop("_u")
    return drawn.where(here < cut).unionByName(drawn.where(here == cut).limit(wanted - before)).drop("_u")


def with_weighted_date(df: DataFrame, key: str, seed: int, salt: str, start: dt.date,
                       days: int = 366, weekday_weight: float = 0.7,
                       name: str = "sale_date") -> DataFrame:
    """A date in start .. start + days - 1; weekend days weigh 1, weekdays
    ``weekday_weight``.

    The draw is inverted in closed form: the weight of a whole week is
    constant, so the target weight gives the week directly, and seven
    cumulative thresholds inside the week give the day. No calendar table,
    join or loop over rows is needed.
    """
    first = start.weekday()
    wts = [1.0 if (first + j) % 7 >= 5 else weekday_weight for j in range(7)]
    week = sum(wts)
    full, rest = divmod(days, 7)
    total = full * week + sum(wts[:rest])
    target = hashed_uniform(seed, salt, key) * F.lit(total)
    k = F.floor(target / F.lit(week))
    r = target - k * F.lit(week)
    offset = F.lit(6)
    for j in range(5, -1, -1):
        acc_j = sum(wts[:j + 1])
        offset = F.when(r < F.lit(acc_j), F.lit(j)).otherwise(offset)
    idx = F.least((k * 7 + offset).cast("int"), F.lit(days - 1))
    return df.withColumn(name, F.date_add(F.lit(start), idx))


def thin_by_rules(df: DataFrame, key: str, seed: int,
                  rules: Sequence[tuple[str, Column, float]]) -> DataFrame:
    """Keep each row with the product of the keep probabilities of the rules it
    matches; each rule draws independently (its own salt). Adds ``rules_matched``."""
    keep = F.lit(True)
    matched = F.lit(0)
    for name, cond, p in rules:
        hit = F.coalesce(cond, F.lit(False))
        u = hashed_uniform(seed, f"rule:{name}", key)
        keep = keep & (~hit | (u < p))
        matched = matched + F.when(hit, 1).otherwise(0)
    return df.withColumn("rules_matched", matched.cast("int")).filter(keep)


def with_weekday_month(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    return (df.withColumn("weekday", weekday_monday0(date_col))
            .withColumn("month", F.month(date_col)))
