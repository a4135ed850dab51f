"""Approximate per-group quantiles and distinct counts with mergeable sketches.

Both aggregates are partial/final aggregations: each task builds a small
sketch per group and only sketches are shuffled, so one hot group costs no
more than its sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per group (rank error about 1/accuracy of n)."""
    c = F.col(col)
    q = F.percentile_approx(c, list(probs), accuracy)
    agg = df.filter(c.isNotNull()).groupBy(*keys).agg(F.count(c).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, keys: Sequence[str], cols: dict[str, str], rsd: float = 0.01,
                    exact_below: int = 100, count_col: str | None = "rows") -> DataFrame:
    """Approximate distinct non-NULL values per group, exact for small counts.

    HyperLogLog++ estimates every count; groups whose estimate is small enough
    that the true count could be at most ``exact_below`` are recounted exactly
    from their distinct (group, value) pairs, which are few by construction.
    """
    margin = int(exact_below * (1 + 6 * rsd)) + 2
    aggs = [F.approx_count_distinct(c, rsd).alias(n) for n, c in cols.items()]
    if count_col:
        aggs = [F.count(F.lit(1)).alias(count_col)] + aggs
    est = df.groupBy(*keys).agg(*aggs)
    out = est
    for name, col in cols.items():
        small = est.filter(F.col(name) <= margin).select(*keys)
        pairs = (df.filter(F.col(col).isNotNull()).join(small, list(keys), "left_semi")
                 .select(*keys, col).distinct())
        exact = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_exact_{name}"))
        out = out.join(exact, list(keys), "left").withColumn(
            name, F.when(F.col(name) <= margin, F.coalesce(F.col(f"_exact_{name}"), F.lit(0)))
            .otherwise(F.col(name)).cast("bigint")).drop(f"_exact_{name}")
    return out
