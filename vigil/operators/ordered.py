"""Running sums and carried values along a global order, without a single-task window.

A window with no partition key sorts everything in one task. These helpers
cut the order into value ranges (boundaries from ``approxQuantile``), run the
window inside each range in parallel, and add what earlier ranges contribute
from a per-range summary that has one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _buckets(df: DataFrame, order_col: str, n: int | None) -> Column:
    spark = df.sparkSession
    n = n or max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    probs = [i / n for i in range(1, n)]
    bounds = sorted({float(b) for b in df.approxQuantile(order_col, probs, 0.001)}) if probs else []
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda x: x < F.col(order_col).cast("double")))


def running_sum(df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str],
                descending: bool = False, out_prefix: str = "cum_", n_buckets: int | None = None,
                tie_col: str | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order_col`` within each group.

    ``order_col`` must be numeric; (``order_col``, ``tie_col``) must be unique within a group.
    """
    g = list(group_cols)
    b = _buckets(df, order_col, n_buckets)
    rows = df.withColumn("_bucket", (-b if descending else b))
    cols = [order_col] + ([tie_col] if tie_col else [])
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in cols]
    w = Window.partitionBy(*g, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for v in value_cols:
        rows = rows.withColumn(out_prefix + v, F.sum(v).over(w))
    totals = rows.groupBy(*g, "_bucket").agg(*[F.sum(v).alias("_tot_" + v) for v in value_cols])
    wt = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_bucket",
                            *[F.coalesce(F.sum("_tot_" + v).over(wt), F.lit(0)).alias("_off_" + v)
                              for v in value_cols])
    out = rows.join(F.broadcast(offsets), [*g, "_bucket"], "left")
    for v in value_cols:
        out = out.withColumn(out_prefix + v, F.col(out_prefix + v) + F.col("_off_" + v))
    return out.drop("_bucket", *["_off_" + v for v in value_cols])


def carry_last(df: DataFrame, group_cols: Sequence[str], order_col: str, tie_col: str, value_col: str,
               out_col: str, strict: bool = False, descending: bool = False,
               n_buckets: int | None = None) -> DataFrame:
    """Add the last non-NULL ``value_col`` at or before each row (strictly before with ``strict``).

    Rows are ordered by (``order_col``, ``tie_col``) ascending, or both
    descending with ``descending``; ``value_col`` may be a struct.
    """
    g = list(group_cols)
    b = _buckets(df, order_col, n_buckets)
    rows = df.withColumn("_bucket", (-b if descending else b))
    if descending:
        order = [F.col(order_col).desc(), F.col(tie_col).desc()]
    else:
        order = [F.col(order_col).asc(), F.col(tie_col).asc()]
    end = -1 if strict else Window.currentRow
    w = Window.partitionBy(*g, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    rows = rows.withColumn("_local", F.last(value_col, ignorenulls=True).over(w))
    # last non-NULL value of each bucket, then the last one of all earlier buckets
    key = F.struct(F.col(order_col), F.col(tie_col))
    if descending:
        key = F.struct((-F.col(order_col)).alias("o"), (-F.col(tie_col)).alias("t"))
    has_value = F.col(value_col).isNotNull()
    summary = rows.groupBy(*g, "_bucket").agg(F.max_by(F.col(value_col), F.when(has_value, key)).alias("_last"))
    wt = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*g, "_bucket", F.last("_last", ignorenulls=True).over(wt).alias("_carry"))
    out = rows.join(F.broadcast(carried), [*g, "_bucket"], "left")
    return out.withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry"))).drop("_bucket", "_local", "_carry")
