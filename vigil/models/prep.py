"""Feature preparation: seeded splits, stratified folds, median imputation, category encoders,
hour pivots and sequence tensors.

Splits and folds depend only on the entity key and a seed (a 64-bit hash),
never on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.ordered import running_sum

_HASH_MOD = 1 << 52


def uniform_hash(key: str, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key value and the seed."""
    h = F.xxhash64(F.col(key).cast("string"), F.lit(f"seed-{int(seed)}"))
    return F.pmod(h, F.lit(_HASH_MOD)).cast("double") / F.lit(float(_HASH_MOD))


def assign_split(df: DataFrame, key: str, fractions: Sequence[float], names: Sequence[str], seed: int,
                 out_col: str = "split") -> DataFrame:
    """Label each row by where its key's hash falls among the cumulative fractions."""
    u = uniform_hash(key, seed)
    expr = None
    edge = 0.0
    for frac, name in zip(fractions[:-1], names[:-1]):
        edge += frac
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out_col, expr)


def train_test_split(df: DataFrame, key: str = "icustay_id", test_fraction: float = 0.2, seed: int = 200) -> DataFrame:
    """One row per key with split 'train' or 'test' (unstratified)."""
    keys = df.select(key).distinct()
    return assign_split(keys, key, [1 - test_fraction, test_fraction], ["train", "test"], seed)


def entity_split(df: DataFrame, key: str = "icustay_id", fractions=(0.6, 0.2, 0.2), seed: int = 200,
                 names=("train", "validation", "test")) -> DataFrame:
    """One row per entity with split train/validation/test; all rows of an entity share a side."""
    keys = df.select(key).distinct()
    return assign_split(keys, key, list(fractions), list(names), seed)


def cv_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 200, out_col: str = "fold") -> DataFrame:
    """Stratified fold numbers 0..k-1: within each label, fold sizes differ by at most one.

    Rows are ranked inside their label by a seeded hash of the key (ties by
    key) with a range-bucketed running count, so a large class is numbered by
    many tasks, and fold = (rank - 1) mod k.
    """
    rows = df.select(key, label).withColumn("_u", uniform_hash(key, seed)).withColumn("_one", F.lit(1))
    ranked = running_sum(rows, [label], "_u", ["_one"], tie_col=key)
    return ranked.select(key, label, F.pmod(F.col("cum__one") - 1, F.lit(k)).cast("int").alias(out_col))


def non_null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold a value."""
    agg = df.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("n_values")) for c in cols])
    return agg.select(F.explode(pairs).alias("p")).select("p.*")


def drop_all_null(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-NULL training values and ``dropped`` = 1 when there are none."""
    counts = non_null_counts(train, cols)
    return counts.withColumn("dropped", F.when(F.col("n_values") == 0, 1).otherwise(0))


def exact_medians(rows: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict[str, tuple[int, float | None]]:
    """Non-NULL count and exact median (mean of the middle two for an even count, None if empty) of each column.

    A quantile sketch of every column, merged from all tasks, brackets its middle within a few parts of
    ``accuracy``. Only the values inside the bracket are then counted one by one, so no task holds all
    distinct values of a column.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)])
    long = rows.select(F.explode(cells).alias("p")).select("p.*").where("value is not null")
    around = F.percentile_approx("value", [0.5 - 2 / accuracy, 0.5 + 2 / accuracy], accuracy)
    brackets = long.groupBy("k").agg(F.count("value").alias("n"), around.alias("q"))  # a row per column
    # all values below the bracket are counted together, under NULL
    counts = long.join(F.broadcast(brackets), "k").where("value <= q[1]").groupBy(
        "k", "n", F.expr("CASE WHEN value >= q[0] THEN value END").alias("value")).count()
    up_to = F.sum("count").over(Window.partitionBy("k").orderBy(F.asc_nulls_first("value")))
    # the middle places are (n + 1) div 2 and n div 2 + 1, counted from 1
    middle = counts.withColumn("last", up_to).where(
        "value is not null and last >= (n + 1) div 2 and last - count < n div 2 + 1").groupBy("k", "n").agg(
        (0.5 * F.min("value") + 0.5 * F.max("value")).alias("median"))
    found = {r.k: (r.n, r.median) for r in middle.collect()}
    return {c: found.get(i, (0, None)) for i, c in enumerate(cols)}


def column_medians(train: DataFrame, cols: Sequence[str], approx: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """One row per column: non-NULL count and median (mean of the middle two for an even count)."""
    if not approx:
        found = exact_medians(train, cols, accuracy)
        return train.sparkSession.createDataFrame([(c, *found[c]) for c in cols], "feature string, n long, median double")
    agg = train.agg(*[F.struct(F.lit(c).alias("feature"), F.count(c).alias("n"), F.percentile_approx(
        F.col(c).cast("double"), 0.5, accuracy).alias("median")).alias(f"c{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*agg.columns)).alias("p")).select("p.*")


def impute_long(rows: DataFrame, key: str, cols: Sequence[str], medians: DataFrame) -> DataFrame:
    """Long form of ``rows``: one row per (key, column) with the value filled by the column median.

    ``medians`` is the small per-column table of :func:`column_medians`;
    ``imputed`` is 1 where a NULL was replaced by a median.
    """
    long = rows.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                         F.col(c).cast("double").alias("value"))
                                                for c in cols])).alias("p")).select(key, "p.feature", "p.value")
    out = long.join(F.broadcast(medians.select("feature", "median")), "feature", "left")
    filled = F.col("value").isNull() & F.col("median").isNotNull()
    return out.select(key, "feature", F.coalesce(F.col("value"), F.col("median")).alias("value"),
                      F.when(filled, 1).otherwise(0).alias("imputed"))


def vocabulary(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL training values per column with their 0-based code-point rank."""
    parts = None
    for c in cols:
        part = train.select(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")).filter(
            F.col("category").isNotNull()).distinct()
        parts = part if parts is None else parts.unionByName(part)
    w = Window.partitionBy("feature").orderBy(F.col("category").asc())
    return parts.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def _long(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(key, F.explode(pairs).alias("p")).select(key, "p.feature", "p.value")


def one_hot_long(train: DataFrame, rows: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per (key, column, training category) with indicator 1 when the row's value equals it."""
    vocab = vocabulary(train, cols).select("feature", "category")
    long = _long(rows, key, cols)
    out = long.join(F.broadcast(vocab), "feature")
    ind = F.when(F.col("value") == F.col("category"), 1).otherwise(0)
    return out.select(key, "feature", "category", ind.alias("indicator"))


def ordinal_codes(train: DataFrame, rows: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per row and column the 0-based rank of its value among sorted training categories, -1 if unseen/NULL."""
    vocab = vocabulary(train, cols)
    out = rows.select(key, *cols)
    for c in cols:
        v = F.broadcast(vocab.filter(F.col("feature") == c).select(F.col("category").alias(c),
                                                                   F.col("code").alias(f"{c}_code")))
        out = out.withColumn(c, F.col(c).cast("string")).join(v, c, "left")
        out = out.withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(-1)).cast("double"))
    return out.select(key, *[f"{c}_code" for c in cols])


def _hour_matrix(seq: DataFrame, signals: Sequence[str], hours: Sequence[int], label: str) -> DataFrame:
    """One row per stay with every signal at every hour: its median where NULL, 0 where the hour is missing."""
    medians = exact_medians(seq, signals)
    filled = {s: F.coalesce(F.col(s).cast("double"), F.lit(medians[s][1]).cast("double")) for s in signals}
    cells = [F.coalesce(F.max(F.when(F.col("hr") == h, filled[s])), F.lit(0.0)).alias(f"{s}__{h}") for h in hours for s in signals]
    return seq.filter(F.col("hr").isin(list(hours))).groupBy("icustay_id").agg(F.max(label).alias(label), *cells)


def pivot_hours(seq: DataFrame, signals: Sequence[str], hours: Sequence[int],
                label: str = "hospital_expire_flag") -> DataFrame:
    """Per signal, one row per stay with its value at each hour.

    A NULL in a present hour takes the signal's median over all rows; an hour
    the stay lacks is 0.
    """
    wide = _hour_matrix(seq, signals, hours, label)
    per_signal = F.array(*[F.struct(F.lit(s).alias("signal"),
                                    *[F.col(f"{s}__{h}").alias(f"h{h}") for h in hours])
                           for s in signals])
    out = wide.select("icustay_id", F.col(label).cast("int").alias(label), F.explode(per_signal).alias("p"))
    return out.select("p.signal", "icustay_id", *[f"p.h{h}" for h in hours], label)


def sequence_tensor(seq: DataFrame, signals: Sequence[str], hours: Sequence[int],
                    label: str = "hospital_expire_flag") -> DataFrame:
    """One ordered hours x signals matrix per stay (filling as in :func:`pivot_hours`) with its label."""
    wide = _hour_matrix(seq, signals, hours, label)
    values = F.array(*[F.array(*[F.col(f"{s}__{h}") for s in signals]) for h in hours])
    return wide.select("icustay_id", values.alias("values"), F.col(label).cast("int").alias(label))
