"""Uniform random shuffle of a table into shards of exact size.

How many rows of each input partition go to each shard is drawn first, for all partitions, from the
law that a uniform shuffle obeys (a multivariate hypergeometric matrix). Each partition then deals
its rows out by a random order of its own, rows move once, and each shard orders what it received at
random. Counts are exact, nothing is retried, and only one small row per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: monotonically_increasing_id keeps the partition number above this bit and the row number below.
ROW_BITS = 33


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each input partition sends to each shard, drawn as a uniform shuffle would.

    Shard sizes differ by one at most; the first shards take the extra rows.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = np.array([total // n_shards + (s < total % n_shards) for s in range(n_shards)], dtype=np.int64)
    matrix = np.zeros((len(rows), n_shards), dtype=np.int64)
    for i, n in enumerate(rows):
        left = int(room.sum())
        for s in range(n_shards - 1):  # one shard after another; numpy's joint draw has a size limit
            left -= int(room[s])
            take = n - int(matrix[i].sum())
            matrix[i, s] = _hypergeometric(rng, int(room[s]), left, take)
        matrix[i, -1] = n - matrix[i].sum()
        room -= matrix[i]
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    if min(good, sample) == 0:
        return 0
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, sample))
    # numpy refuses populations this large; of over a billion rows, a million at a time are as good as
    # drawn with replacement, and what is left is updated after each million
    taken = 0
    while sample:
        step = min(sample, 10**6)
        p = good / (good + bad)
        got = min(int(rng.binomial(step, p)), good)
        got = max(got, step - bad)
        taken, good, bad, sample = taken + got, good - got, bad - (step - got), sample - step
    return taken


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 17, slice_rows: int = 20_000) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to every row.

    Every arrangement of the rows over all slots is equally likely; shard sizes differ by one row at
    most. Nulls, repeated rows and an empty table need no care, as no column is looked at; columns
    named like the two results are replaced. ``df`` is read three times and must give the same
    partitions each time, as a stored table does; otherwise the job fails rather than lose rows.
    ``slice_rows`` bounds how many rows one sort holds together, on average.
    """
    own = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")]
    numbered = df.select(F.struct(*own).alias("row"), F.monotonically_increasing_id().alias("at"))
    counts = {r.part: r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    parts = sorted(counts)
    drawn = communication_matrix([counts[p] for p in parts], n_shards, seed)
    shares = df.sparkSession.sparkContext.broadcast({p: drawn[i] for i, p in enumerate(parts)})  # a row a partition

    @F.pandas_udf("int")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        part, order = -1, None
        for at in batches:
            if len(at) and part != at.iloc[0] >> ROW_BITS:
                part = int(at.iloc[0] >> ROW_BITS)
                share = shares.value[part]
                order = np.repeat(np.arange(len(share), dtype=np.int32), share)
                np.random.default_rng([seed, part]).shuffle(order)
            place = at.to_numpy() & ((1 << ROW_BITS) - 1)
            if len(place) and place[-1] >= len(order):
                raise ValueError("the table to shuffle changed its partitions between two reads; store it first")
            yield pd.Series(order[place] if len(place) else np.array([], dtype=np.int32))

    slices = max(1, -(-sum(counts.values()) // (n_shards * slice_rows)))
    mix = F.xxhash64(F.lit(seed), "at")
    dealt = numbered.withColumn("shard", deal("at")).withColumn("slice", F.pmod(mix, F.lit(slices)))
    sizes = numbered.select("at").withColumn("shard", deal("at")).groupBy(
        "shard", F.pmod(mix, F.lit(slices)).alias("slice")).count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    shuffled = Window.partitionBy("shard", "slice").orderBy(F.xxhash64(F.lit(seed + 1), "at"), "at")
    return (dealt.withColumn("place", F.row_number().over(shuffled))
            .join(F.broadcast(starts), ["shard", "slice"])  # a row for every slice_rows rows
            .select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among eight shards, with its size and the checksum of its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs, 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
