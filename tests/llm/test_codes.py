import hashlib
import math

import numpy as np

from vigil.llm import codes


def brute(rows, size=256, rounds=4):
    """The same codes by measuring every entry with whole numbers."""
    kept = sorted((i, v, y) for i, v, y in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cells = [[math.floor(1024 * x) for x in v] for _, v, _ in kept]
    width = len(cells[0]) // 4
    parts = [[c[p * width : (p + 1) * width] for c in cells] for p in range(4)]
    books = [[list(x) for x in part[:size]] for part in parts]

    def pick(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(parts, books):
            named = [pick(x, book)[1] for x in part]
            for e in range(len(book)):
                own = [x for x, i in zip(part, named) if i == e]
                if own:
                    book[e] = [sum(c) // len(own) for c in zip(*own)]
    found = [[pick(part[r], book) for part, book in zip(parts, books)] for r in range(len(kept))]
    errors = [sum(d for d, _ in f) for f in found]
    total = {}
    for (_, _, y), e in zip(kept, errors):
        total[y] = total.get(y, 0) + e
    text = ",".join(str(x) for book in books for e in book for x in e)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {(i, "".join(f"{n:02x}" for _, n in f), e, total[y], digest) for (i, _, y), f, e in zip(kept, found, errors)}


def query(spark, tmp_path, rows):
    path = tmp_path / "embeddings.parquet"
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(str(path))
    return codes.embedding_codes(spark, str(tmp_path))


def test_codes_match_whole_number_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)], i % 3 or None) for i in range(400)]
    rows += [(500 + i, rows[i][1], None) for i in range(20)]  # equal vectors
    rows += [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] * 8, 1)]
    got = {tuple(r) for r in query(spark, tmp_path, rows).collect()}
    assert got == brute(rows)


def test_fewer_vectors_than_entries_and_none(spark, tmp_path):
    rows = [(i, [float(i % 2)] * 4, None) for i in range(5)]
    assert {tuple(r) for r in query(spark, tmp_path, rows).collect()} == brute(rows)
    empty = tmp_path / "none"
    empty.mkdir()
    assert query(spark, empty, [(1, None, 1)]).count() == 0


def test_other_lengths_are_left_out_and_huge_components_do_not_overflow(spark):
    rows = [(1, [0.5] * 8, 1), (2, [0.5] * 4, 1), (3, [0.5] * 7, 1), (4, [3e38] * 8, 1), (5, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", df_one())
    found = {r.vec_id: r.error for r in codes.encode(df)[0].collect()}
    assert found == {1: 0, 4: 0}


def df_one():
    from pyspark.sql import functions as F
    return F.lit(1)  # an extra column with the name of a result


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(0)
    centres = rng.integers(-900, 900, (40, 16))
    points = centres[rng.integers(0, 40, 3000)] + rng.integers(-60, 60, (3000, 16))
    entries = points[:256]
    pivots = codes.spread_pivots(entries, 8)
    index, best, measured = codes.nearest_entry(points, codes._far(points, pivots), entries, pivots)
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()
    assert measured < 0.3 * apart.size
