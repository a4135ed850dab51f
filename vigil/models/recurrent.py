"""Sequence-model jobs: the per-signal and multivariate LSTMs, their accuracy per split, and a forest on top of them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.models import forest, prep, sequence
from vigil.operators import metrics
from vigil.plans import ClinicalPipeline, specs
from vigil.session import cut_lineage

KEY = "icustay_id"
LABEL = "hospital_expire_flag"


def _inputs(pipe: ClinicalPipeline, seed: int):
    seq = cut_lineage(pipe.sequence_input)
    split = prep.entity_split(seq, KEY, (0.6, 0.2, 0.2), seed)
    return seq, split


def _scored(rows: DataFrame, probs: DataFrame, model_col: str | None) -> DataFrame:
    keys = [F.col("_key").alias(KEY)] + ([F.col("_model").alias(model_col)] if model_col else [])
    probs = probs.select(*keys, "probability")
    on = [KEY] + ([model_col] if model_col else [])
    out = rows.join(probs, on)
    return out.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def lstm_multivariate(spark: SparkSession, root: str, seed: int = 200, epochs: int = 10, batch: int = 3,
                      hidden: int = 5, pipe: ClinicalPipeline | None = None) -> DataFrame:
    """One LSTM over 7 hourly steps of 6 vitals per stay, trained on the training stays only."""
    seq, split = _inputs(pipe or ClinicalPipeline.from_parquet(spark, root), seed)
    tensor = prep.sequence_tensor(seq, specs.SEQUENCE_SIGNALS, specs.SEQUENCE_HOURS)
    rows = cut_lineage(tensor.join(split, KEY).select(KEY, "split", F.col(LABEL).alias("actual"),
                                                     F.flatten("values").alias("x")))
    steps, size = len(specs.SEQUENCE_HOURS), len(specs.SEQUENCE_SIGNALS)
    params, _ = sequence.train(rows.filter(F.col("split") == "train"), KEY, "x", "actual", steps, size,
                               hidden=hidden, epochs=epochs, batch=batch, seed=seed)
    if not params:
        params = {"model": sequence.init_params(size, hidden, seed)}
    probs = sequence.predict(rows, params, KEY, "x", steps, size)
    return _scored(rows, probs, None).select(KEY, "split", F.col("actual").cast("int"), "probability", "predicted")


def lstm_per_signal(spark: SparkSession, root: str, seed: int = 200, epochs: int = 10, batch: int = 3,
                    hidden: int = 5, pipe: ClinicalPipeline | None = None) -> DataFrame:
    """Six LSTMs, one per vital sign, each reading a stay's seven hourly values as one step."""
    seq, split = _inputs(pipe or ClinicalPipeline.from_parquet(spark, root), seed)
    hours = prep.pivot_hours(seq, specs.SEQUENCE_SIGNALS, specs.SEQUENCE_HOURS)
    x = F.array(*[F.col(f"h{h}") for h in specs.SEQUENCE_HOURS])
    rows = cut_lineage(hours.join(split, KEY).select("signal", KEY, "split", F.col(LABEL).alias("actual"),
                                                     x.alias("x")))
    size = len(specs.SEQUENCE_HOURS)
    params, _ = sequence.train(rows.filter(F.col("split") == "train"), KEY, "x", "actual", 1, size,
                               model_col="signal", hidden=hidden, epochs=epochs, batch=batch, seed=seed)
    for i, sig in enumerate(sorted(specs.SEQUENCE_SIGNALS)):
        params.setdefault(sig, sequence.init_params(size, hidden, seed + i))
    probs = sequence.predict(rows, params, KEY, "x", 1, size, model_col="signal")
    out = _scored(rows, probs, "signal")
    return out.select("signal", KEY, "split", F.col("actual").cast("int"), "probability", "predicted")


def mortality_ensemble(spark: SparkSession, root: str, seed: int = 200, grid: dict[str, list] | None = None) -> DataFrame:
    """In-hospital death predicted by a forest over the six recurrent models' probabilities and the other stay features.

    The recurrent models stand in for the summaries of the vital signs that they read. Both stages, their
    preparation and the forest's settings learn from the training stays alone; without any, predictions are NULL.
    """
    pipe = ClinicalPipeline.from_parquet(spark, root)
    signals = lstm_per_signal(spark, root, seed, pipe=pipe)
    columns = [f"lstm_{s}" for s in specs.SEQUENCE_SIGNALS]
    first = signals.groupBy(KEY, "split", "actual").agg(*[
        F.max(F.when(F.col("signal") == s, F.col("probability"))).alias(c) for s, c in zip(specs.SEQUENCE_SIGNALS, columns)])
    read = {f"{s}_{part}" for s in specs.SEQUENCE_SIGNALS for part in ("mean", "max", "min")}
    numeric = [c for c in specs.numeric_inputs() if c not in read]
    features = pipe.features(6).select(KEY, *numeric, *specs.CATEGORICAL_INPUTS)
    rows = cut_lineage(first.join(features, KEY, "left"))
    spec = replace(forest.MORTALITY, grid=grid or {"numTrees": [250], "maxDepth": [5, 10]})
    fitted = forest.tune_forest(rows.where("split = 'train'"), [*columns, *numeric], specs.CATEGORICAL_INPUTS, "actual", spec)
    if fitted.model is None:
        return rows.select(KEY, "split", "actual", *columns, F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("int").alias("predicted"))
    return rows.join(forest.predict_binary(fitted.model, rows, KEY), KEY).select(
        KEY, "split", "actual", *columns, "probability", "predicted")


def accuracy_by_split(spark: SparkSession, root: str, seed: int = 200) -> DataFrame:
    """Accuracy per signal and split of the per-signal models, plus the multivariate model as 'all'."""
    pipe = ClinicalPipeline.from_parquet(spark, root)
    per = lstm_per_signal(spark, root, seed, pipe=pipe)
    multi = lstm_multivariate(spark, root, seed, pipe=pipe).withColumn("signal", F.lit("all"))
    return metrics.accuracy_by_split(per.unionByName(multi.select(*per.columns)), ["signal", "split"]).select(
        "signal", "split", "n", "accuracy")
