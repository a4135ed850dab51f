"""Profiling aggregates: counts, summaries, shares, modes, histograms and box-plot figures.

All are single-pass grouped aggregates. Quantiles use Spark's exact
``percentile`` (a frequency map of distinct values per group), which stays
small for the integer-like columns profiled here; ``describe(approx=True)``
switches to the mergeable ``percentile_approx`` sketch for very large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def distinct_counts(df: DataFrame, cols: dict[str, Column | str]) -> DataFrame:
    """One row of exact distinct counts: ``cols`` maps output name to column."""
    return df.agg(*[F.count_distinct(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in cols.items()])


def per_entity(df: DataFrame, key: str, col: str, how: str = "max") -> DataFrame:
    """One value per entity (its max, min or first) before summarizing."""
    fn = {"max": F.max, "min": F.min}[how]
    return df.groupBy(key).agg(fn(col).alias(col))


def describe(df: DataFrame, col: str, per: str | None = None, approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std (NULL below two values), min, quartiles, max of ``col``.

    Quartiles interpolate linearly between order statistics. With ``per``, the
    entity's largest value is summarized instead of every row.
    """
    src = per_entity(df, per, col) if per else df
    c = F.col(col).cast("double")
    if approx:
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    else:
        q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = src.agg(F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                  F.min(c).alias("min"), q.alias("_q"), F.max(c).alias("max"))
    return agg.select("count", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")


def with_share(counts: DataFrame, count_col: str, share_col: str = "share",
               digits: int | None = None) -> DataFrame:
    """Add each group's share of the total.

    The total is a one-row aggregate joined back by broadcast on a constant
    key, so no single-partition window is needed.
    """
    total = counts.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
    out = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
    share = F.col(count_col) / F.col("_total")
    if digits is not None:
        share = F.round(share, digits)
    return out.withColumn(share_col, share).drop("_total")


def value_shares(df: DataFrame, col: str, count_col: str = "count", share_col: str = "share",
                 digits: int | None = None) -> DataFrame:
    """Rows per value of ``col`` (NULL is its own value) and each value's share."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return with_share(counts, count_col, share_col, digits)


def group_mode(df: DataFrame, key: str, col: str) -> DataFrame:
    """Most frequent non-NULL value per entity; ties go to the smallest value; all-NULL gives NULL."""
    return df.groupBy(key).agg(F.mode(col, deterministic=True).alias(col))


def histogram(df: DataFrame, col: str, width: float, bin_col: str = "bin", count_col: str = "count") -> DataFrame:
    """Rows per bin ``floor(col / width)``; only bins with rows appear."""
    b = F.floor(F.col(col) / F.lit(width)).cast("bigint")
    return df.filter(F.col(col).isNotNull()).groupBy(b.alias(bin_col)).agg(F.count(F.lit(1)).alias(count_col))


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Box-plot figures: quartiles, IQR, 1.5 IQR whiskers at data points, outlier count and n.

    Two passes: the quartiles (three scalars) first, then one aggregate for
    whiskers and outliers with the quartiles as literals.
    """
    c = F.col(col).cast("double")
    q = df.agg(F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
               F.count(c).alias("n")).first()
    spark = df.sparkSession
    if q["n"] == 0 or q["q"] is None:
        schema = "n bigint, q1 double, median double, q3 double, iqr double, whisker_low double, " \
                 "whisker_high double, outliers bigint"
        return spark.createDataFrame([(0, None, None, None, None, None, None, 0)], schema)
    q1, med, q3 = (float(x) for x in q["q"])
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    wl = F.min(F.when(c >= lo, c))
    wh = F.max(F.when(c <= hi, c))
    # outliers lie outside the whiskers, which are the extreme data points inside the fences
    outliers = F.sum(F.when((c < lo) | (c > hi), 1).otherwise(0)).cast("bigint")
    agg = df.filter(c.isNotNull()).agg(F.count(c).alias("n"), wl.alias("whisker_low"), wh.alias("whisker_high"),
                                       outliers.alias("outliers"))
    agg = agg.select("n", F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
                     F.lit(iqr).alias("iqr"), "whisker_low", "whisker_high", "outliers")
    return agg


def class_sizes(df: DataFrame, col: str, classes: Sequence[int], count_col: str = "count") -> DataFrame:
    """Rows per class for a fixed class list, 0 for absent classes."""
    spark: SparkSession = df.sparkSession
    grid = spark.createDataFrame([(int(c),) for c in classes], T.StructType([T.StructField(col, T.IntegerType())]))
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    out = F.broadcast(grid).join(counts, col, "left")
    return out.select(col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (give a total order), optionally numbered 1..k.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of k rows per
    partition, so no full sort is needed.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def ordered(df: DataFrame, keys: Sequence[Column | str], limit: int | None = None) -> DataFrame:
    """Multi-key sort, with an optional head."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit else out
