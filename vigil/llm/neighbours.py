"""Approximate nearest neighbours by a permutation index.

Vectors that lie close together see a fixed set of pivots in a similar order. A vector is posted in the
lists of its nearest pivots, a query reads the lists of its own, and the footrule distance of the two
orders picks the candidates whose true distance is then measured. Equal vectors are indexed once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import cut_lineage


def _orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :prefix]


def nearest(vectors: DataFrame, is_query, k: int = 10, n_pivots: int = 128, prefix: int = 32, keep: float = 0.25,
            block: int = 20_000, least: int = 200) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. ``score`` is the
    Euclidean distance of the original vectors in double precision; ties go to the smaller id. Null ids,
    null, empty and zero vectors and those with null or non-finite components take no part; of vectors
    of different lengths, each meets only its like. The pivots are ``n_pivots`` distinct vectors, the
    first by hash; every vector is posted under ``prefix`` of them. Of each part of a list a query
    measures the share ``keep`` with the lowest footrule distance, ``least`` vectors at least, and all
    that tie with the last. Vectors without any groups need a long ``prefix``: with few lists the share
    alone misses a quarter of their neighbours.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    # the ids of equal vectors beyond a query's own and its k nearest can never be returned
    first = Window.partitionBy("v").orderBy("vec_id")
    ids = cut_lineage(usable.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n"))
    distinct = cut_lineage(ids.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = cut_lineage(usable.where(is_query).withColumnRenamed("vec_id", "query_id"))
    chosen = [r.v for r in distinct.orderBy(F.xxhash64("v"), "v").limit(n_pivots).collect()]
    by_size: dict[int, np.ndarray] = {}
    for v in chosen:
        by_size.setdefault(len(v), []).append(v)
    by_size = {n: np.array(v) for n, v in by_size.items()}

    @F.pandas_udf("array<int>")
    def order(v: pd.Series) -> pd.Series:
        out = pd.Series([[-len(x)] for x in v], index=v.index, dtype=object)  # no pivot has this length
        for n, pivots in by_size.items():
            like = np.flatnonzero(v.str.len() == n)
            for lo in range(0, len(like), 4096):
                at = like[lo : lo + 4096]
                for i, o in zip(at, _orders(np.stack(v.iloc[at].to_numpy()), pivots, prefix)):
                    out.iloc[i] = o
        return out

    def posted(rows: DataFrame, key) -> tuple[DataFrame, DataFrame]:
        """Rows under each of their pivots, in lists cut into parts of about ``block`` rows."""
        lists = cut_lineage(rows.withColumn("seen", order("v"))).withColumn("dim", F.size("v")) \
            .withColumn("pivot", F.explode("seen"))
        parts = lists.groupBy("dim", "pivot").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
        return lists.withColumn("hash", F.xxhash64(key)), parts  # ``parts`` has a row per pivot

    index, index_parts = posted(distinct, "v")
    asked, asked_parts = posted(queries, "query_id")
    sizes = F.broadcast(index_parts.withColumnRenamed("parts", "index_parts").join(
        asked_parts.withColumnRenamed("parts", "query_parts"), ["dim", "pivot"]))
    own, all_of = (lambda n: F.pmod("hash", F.col(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)))
    index = index.join(sizes, ["dim", "pivot"]).withColumn("i", own("index_parts")).withColumn("q", all_of("query_parts"))
    asked = asked.join(sizes, ["dim", "pivot"]).withColumn("q", own("query_parts")).withColumn("i", all_of("index_parts"))

    def search(key, listed: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(listed) and len(asking):
            v = np.stack(listed["v"].to_numpy())
            orders = np.stack(listed["seen"].to_numpy())
            depth = orders.shape[1]
            steps = np.arange(depth, dtype=np.int32)[:, None]
            place = np.full((max(n_pivots, int(orders.max()) + 1), len(v)), depth, dtype=np.int32)
            if orders.min() >= 0:
                np.put_along_axis(place, orders.T, steps, axis=0)
            take = max(least, int(keep * len(v)))
            for query_id, at, seen in zip(asking["query_id"], asking["v"], asking["seen"]):
                near = np.arange(len(v))
                if len(v) > take:
                    footrule = np.maximum(place[seen], steps).sum(axis=0)  # half the footrule, up to a constant
                    near = np.flatnonzero(footrule <= np.partition(footrule, take - 1)[take - 1])
                apart = v[near]
                apart -= at
                apart *= apart
                far = np.sqrt(apart.sum(axis=1))
                last = np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)]
                best = near[far <= last]
                rows = sorted((f, int(i)) for f, n in zip(far[far <= last], best) for i in listed["ids"].iloc[n] if i != query_id)
                found += [(query_id, i, f) for f, i in rows[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dim", "pivot", "i", "q"]
    met = index.select(*keys, "v", "ids", "seen").groupBy(*keys).cogroup(
        asked.select(*keys, "query_id", "v", "seen").groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (met.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every embedding whose id is divisible by 100."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
