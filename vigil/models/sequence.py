"""One-layer LSTM classifiers trained over Spark partitions.

The network reads ``steps`` vectors of ``input_size`` values, runs one LSTM
layer of ``hidden`` units, and maps the last hidden state through a linear
layer and a sigmoid; the loss is binary cross-entropy and the optimizer Adam.

Training is data-parallel, in the same way at every size: a hash of the key deals the rows to ``shards``
shards. Each epoch is one Spark job in which every shard starts from the shared weights and optimizer
state and runs minibatch Adam over its rows as they arrive. The shared weights then move by the sum of the
shards' movements, about as far as if their batches had followed each other; the optimizer's running
means are averaged by row count. Only weights (a few hundred numbers per model and shard) travel to
the driver. Several models (one per ``model_key`` value, such as one per vital sign) train side by side.
"""

from __future__ import annotations

import copy
import pickle
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ship this module's code with the tasks, so executors need only numpy and pandas
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAMES = ("W", "b", "V", "a")


def init_params(input_size: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(hidden), 1/sqrt(hidden)) initialization for every weight."""
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(hidden)
    return {"W": rng.uniform(-k, k, (input_size + hidden, 4 * hidden)),
            "b": rng.uniform(-k, k, 4 * hidden),
            "V": rng.uniform(-k, k, (hidden, 1)),
            "a": rng.uniform(-k, k, 1)}


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def forward(p: dict[str, np.ndarray], X: np.ndarray):
    """Probabilities for a batch ``X`` of shape (batch, steps, input_size), and the cache for backward."""
    B, T, _ = X.shape
    H = p["V"].shape[0]
    h = np.zeros((B, H))
    c = np.zeros((B, H))
    cache = []
    for t in range(T):
        xh = np.concatenate([X[:, t, :], h], axis=1)
        z = xh @ p["W"] + p["b"]
        i, f, g, o = _sigmoid(z[:, :H]), _sigmoid(z[:, H:2 * H]), np.tanh(z[:, 2 * H:3 * H]), _sigmoid(z[:, 3 * H:])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        cache.append((xh, i, f, g, o, c, c_new, tc))
        h, c = h_new, c_new
    y = _sigmoid(h @ p["V"] + p["a"])[:, 0]
    return y, (cache, h)


def loss_and_grads(p: dict[str, np.ndarray], X: np.ndarray, y: np.ndarray):
    """Mean binary cross-entropy of a batch and its gradients (back-propagation through time)."""
    prob, (cache, h_last) = forward(p, X)
    eps = 1e-12
    loss = float(-np.mean(y * np.log(prob + eps) + (1 - y) * np.log(1 - prob + eps)))
    B = X.shape[0]
    H = p["V"].shape[0]
    D = X.shape[2]
    dz_out = ((prob - y) / B)[:, None]
    g = {"V": h_last.T @ dz_out, "a": dz_out.sum(axis=0), "W": np.zeros_like(p["W"]), "b": np.zeros_like(p["b"])}
    dh = dz_out @ p["V"].T
    dc = np.zeros((B, H))
    for xh, i, f, gg, o, c_prev, c_new, tc in reversed(cache):
        do = dh * tc
        dc = dc + dh * o * (1 - tc ** 2)
        di, df, dg = dc * gg, dc * c_prev, dc * i
        dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (1 - gg ** 2), do * o * (1 - o)], axis=1)
        g["W"] += xh.T @ dz
        g["b"] += dz.sum(axis=0)
        dxh = dz @ p["W"].T
        dh = dxh[:, D:]
        dc = dc * f
    return loss, g


def adam_update(p, grads, m, v, t, lr=1e-3, b1=0.9, b2=0.999, eps=1e-8):
    """One Adam step with the usual bias correction (PyTorch defaults)."""
    t += 1
    for k in NAMES:
        m[k] = b1 * m[k] + (1 - b1) * grads[k]
        v[k] = b2 * v[k] + (1 - b2) * grads[k] ** 2
        mh = m[k] / (1 - b1 ** t)
        vh = v[k] / (1 - b2 ** t)
        p[k] = p[k] - lr * mh / (np.sqrt(vh) + eps)
    return t


def _zeros(p):
    return {k: np.zeros_like(p[k]) for k in NAMES}


def _matrix(col: pd.Series, steps: int, size: int) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float).reshape(steps, size) for v in col]) if len(col) else \
        np.zeros((0, steps, size))


def _epoch_fn(state_bc, steps, size, batch, seed, epoch):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Train every shard of this task; a shard's rows follow each other, possibly over several frames."""
        shared = pickle.loads(state_bc.value)
        at, state, n, loss_sum, rng = None, None, 0, 0.0, None

        def result() -> pd.DataFrame:
            return pd.DataFrame([(at[0], pickle.dumps(state), n, loss_sum)], columns=["model", "blob", "n", "loss_sum"])

        for frame in frames:
            for key, rows in frame.groupby(["_model", "_shard"], sort=False):
                if key != at:
                    if at:
                        yield result()
                    at, n, loss_sum, rng = key, 0, 0.0, np.random.default_rng([seed, epoch, int(key[1])])
                    state = copy.deepcopy(shared[key[0]])
                X, y = _matrix(rows["_x"], steps, size), rows["_y"].to_numpy(dtype=float)
                order = rng.permutation(len(y))
                for start in range(0, len(order), batch):
                    idx = order[start:start + batch]
                    loss, grads = loss_and_grads(state[0], X[idx], y[idx])
                    state = (*state[:3], adam_update(state[0], grads, *state[1:]))
                    loss_sum += loss * len(idx)
                n += len(y)
        if at:
            yield result()
    return run


def deal(df: DataFrame, key: str, x_col: str, y_col: str, model_col: str | None, shards: int) -> DataFrame:
    """Training rows with each model's shards in partitions of their own, as far as hashing separates them."""
    data = df.select(F.col(key).cast("long").alias("_key"), F.col(x_col).alias("_x"), F.col(y_col).cast("double").alias("_y"),
                     (F.col(model_col).cast("string") if model_col else F.lit("model")).alias("_model"))
    data = data.withColumn("_shard", F.pmod(F.xxhash64("_key"), F.lit(shards)).cast("int"))
    models = data.select("_model").distinct().count()
    return data.repartition(max(1, models * shards), "_model", "_shard").sortWithinPartitions("_model", "_shard", "_key")


def train(df: DataFrame, key: str, x_col: str, y_col: str, steps: int, input_size: int,
          model_col: str | None = None, hidden: int = 5, epochs: int = 10, batch: int = 3, seed: int = 0,
          shards: int = 4):
    """Train one network per ``model_col`` value; returns ({model: params}, [mean loss per epoch per model]).

    ``x_col`` is a flat array of ``steps * input_size`` values per row (step-major). More ``shards`` use more
    cores, but their movements, made without each other, add up less exactly. Without rows there are no models.
    """
    spark = df.sparkSession
    data = deal(df, key, x_col, y_col, model_col, shards).cache()
    models = [r[0] for r in data.select("_model").distinct().collect()]
    state = {}
    for i, mk in enumerate(sorted(models)):
        p = init_params(input_size, hidden, seed + i)
        state[mk] = (p, _zeros(p), _zeros(p), 0)
    history = []
    for epoch in range(epochs):
        bc = spark.sparkContext.broadcast(pickle.dumps(state))
        out = data.mapInPandas(_epoch_fn(bc, steps, input_size, batch, seed, epoch),
                               "model string, blob binary, n long, loss_sum double").collect()
        bc.unpersist()
        merged: dict[str, list] = {}
        for r in out:
            merged.setdefault(r["model"], []).append((pickle.loads(r["blob"]), r["n"], r["loss_sum"]))
        losses = {}
        for mk, parts_out in merged.items():
            total = sum(nn for _, nn, _ in parts_out)
            before = state[mk][0]
            moved = {k: before[k] + sum(st[0][k] - before[k] for st, _, _ in parts_out) for k in NAMES}
            first, second = [{k: sum(st[j][k] * nn for st, nn, _ in parts_out) / total for k in NAMES} for j in (1, 2)]
            state[mk] = (moved, first, second, max(st[3] for st, _, _ in parts_out))
            losses[mk] = sum(ls for _, _, ls in parts_out) / total
        history.append(losses)
    data.unpersist()
    return {mk: s[0] for mk, s in state.items()}, history


def predict(df: DataFrame, params: dict[str, dict], key: str, x_col: str, steps: int, input_size: int,
            model_col: str | None = None) -> DataFrame:
    """Probability of each row under its model, computed inside the tasks from broadcast weights."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(pickle.dumps(params))
    data = df.select(F.col(key).cast("long").alias("_key"), F.col(x_col).alias("_x"),
                     (F.col(model_col).cast("string") if model_col else F.lit("model")).alias("_model"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = pickle.loads(bc.value)
        for frame in batches:
            out = []
            for mk, grp in frame.groupby("_model", sort=False):
                prob, _ = forward(weights[mk], _matrix(grp["_x"], steps, input_size))
                out.append(pd.DataFrame({"_key": grp["_key"].to_numpy(), "_model": mk, "probability": prob}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return data.mapInPandas(run, "_key long, _model string, probability double")
