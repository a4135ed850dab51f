import numpy as np
from pyspark.sql import functions as F

from vigil.llm.neighbours import nearest, nearest_embeddings


def by_hand(rows, query, k=10):
    v = dict(rows)[query]
    far = sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for i, w in rows if i != query)
    return far[:k]


def test_recall_against_brute_force(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = [(r.vec_id, np.array(r.embedding, dtype=float)) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    got = {}
    for r in nearest_embeddings(spark, root).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {i for i, _ in rows if i % 100 == 0}
    hits = 0
    for q, found in got.items():
        want = by_hand(rows, q)
        assert sorted(r for r, _, _ in found) == list(range(1, 11))
        hits += len({i for _, i in want} & {i for _, i, _ in found})
    assert hits >= 0.95 * 10 * len(got)


def test_recall_of_many_vectors_without_groups(spark):
    made_up = np.random.default_rng(5).normal(size=(10_000, 64))
    made_up /= np.linalg.norm(made_up, axis=1)[:, None]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made_up)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(df, F.col("vec_id") % 100 == 0).collect()}
    hits = 0
    for q in range(0, len(made_up), 100):
        far = ((made_up - made_up[q]) ** 2).sum(axis=1)
        hits += sum((q, int(i)) in found for i in np.argsort(far)[1:11])
    assert len(found) == 1000 and hits >= 900


def test_odd_vectors_ties_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(30 + i, [float(i), 5.0]) for i in range(5)] + [
        (50, None), (51, [0.0, 0.0]), (52, [nan, 1.0]), (53, [inf, 1.0]), (54, [None, 1.0]), (55, []), (None, [1.0, 1.0]),
        (56, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(df, F.col("vec_id").isin(3, 30, 50, 51, 56), k=4, n_pivots=4, prefix=3, block=3).collect()
    clean = [(i, np.array(v)) for i, v in rows[:35]]
    for q in (3, 30):
        assert sorted((r.rank, r.vec_id) for r in got if r.query_id == q) == [
            (n + 1, i) for n, (_, i) in enumerate(by_hand(clean, q, 4))]
    assert {r.query_id for r in got} == {3, 30}
    assert nearest(df.limit(0), F.lit(True)).count() == 0
