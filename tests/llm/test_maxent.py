import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.llm import maxent

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall((text or "").encode().lower()), None]


def test_counts_by_hand_and_held_out_gain(spark, data_root):
    root = f"{data_root}/sf0.01"
    docs = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    aside = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    c = Counter(w for i, d in docs.items() if i not in aside for w in d)
    n, v = sum(c.values()), len(c)
    rows = {r.doc_id: r for r in maxent.document_scores(spark, root).collect()}
    assert set(rows) == set(docs)
    for i, d in docs.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in aside, len(d), sum(w in c for w in d), n)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (n + v + 1)) for w in d), rel=1e-9)
    assert sum(rows[i].score for i in aside) > 0.97 * sum(rows[i].base_score for i in aside)


def test_probabilities_sum_to_one(spark):
    # made-up training texts; every continuation of "a b" that the model tells apart is scored
    training = spark.createDataFrame([(i, "a b c d" if i % 2 else "b a d") for i in range(40)], "slice long, text string") \
        .withColumn("text", F.col("text").cast("binary"))
    counts = maxent.word_counts(training)
    model = maxent.train(training, counts)
    ids = maxent.np.array([model["frequent"][b"a"], model["frequent"][b"b"], 0])
    total = 0.0
    for group in range(maxent.WIDTH):
        ids[2] = group * maxent.WIDTH
        (_, rows, _), (_, inner, _) = maxent._steps(ids, maxent.np.array([0]))
        first, second = (maxent.np.exp(maxent._log_weights(model, step, ids, r)[2]) for step, r in ((0, rows), (1, inner)))
        total += float(first[group] / first.sum() * (second / second.sum()).sum())
    assert total == pytest.approx(1, abs=1e-4)


def test_refinement_reads_all_documents(spark, monkeypatch):
    seen, counts_of = [], maxent._counts

    def counted(training, model):
        found = counts_of(training, model)
        seen.append(float(found[0][0].sum()))
        return found

    monkeypatch.setattr(maxent, "_counts", counted)
    training = spark.createDataFrame([(i, b"a b c") for i in range(40)], "slice long, text binary")  # made-up texts
    maxent.train(training, maxent.word_counts(training))
    assert seen == [40 * 4 * maxent.FEATURES]


def test_odd_rows(spark):
    training = spark.createDataFrame([(1, None), (2, "")], "slice long, text string")
    counts = maxent.word_counts(training.withColumn("text", F.col("text").cast("binary")))
    model = maxent.train(training.withColumn("text", F.col("text").cast("binary")), counts)
    docs = spark.createDataFrame([(1, None), (2, "new words"), (3, "x " * 60_000)], "at long, text string")
    got = {r.at: r for r in maxent.score_texts(docs, counts, model).collect()}
    assert [got[i].n_tokens for i in (1, 2, 3)] == [1, 3, 60_001] and [got[i].n_known for i in (1, 2, 3)] == [1, 1, 1]
    assert maxent.score_texts(docs.limit(0), counts, model).count() == 0


def test_repeated_contexts_are_worked_out_once(monkeypatch):
    np = maxent.np
    rng = np.random.default_rng(3)
    width = maxent.WIDTH
    model = {"class": rng.normal(size=width).astype("f4"), "member": rng.normal(size=(width, width)).astype("f4"),
             "weights": rng.normal(size=(2, maxent.ROWS, width)).astype("f4")}
    ids, starts = np.tile(rng.integers(0, width * width, 50), 40), np.arange(40) * 50  # 40 copies of a made-up text
    expected, logs = np.zeros((2, maxent.ROWS, width)), np.zeros(len(ids))
    for step, rows, outcome in maxent._steps(ids, starts):
        table = np.exp(maxent._log_weights(model, step, ids, rows).astype(float))
        table /= table.sum(axis=1, keepdims=True)
        logs += np.log(table[np.arange(len(ids)), outcome])
        for r in rows:
            np.add.at(expected[step], r, table)
    worked_out, chances = [], maxent._chances
    monkeypatch.setattr(maxent, "_chances", lambda odds, step, c: worked_out.append(len(c)) or chances(odds, step, c))
    odds, total = maxent._odds(model), np.zeros_like(expected)
    maxent._add_expected(total, odds, [maxent._contexts(ids, starts)])
    assert np.allclose(total, expected, rtol=1e-4, atol=1e-6)
    assert np.allclose(maxent._log_scores(model, odds, ids, starts), logs, atol=1e-4)
    assert worked_out == [50] * 4


def test_refinement_expects_as_many_tokens_as_occur(spark):
    training = spark.createDataFrame([(i, b"a b c") for i in range(40)], "slice long, text binary")  # made-up texts
    model = maxent.train(training, maxent.word_counts(training), refinements=0)
    _, expected = maxent._counts(training, model | {"seen": None})
    assert expected.sum(axis=(1, 2)) == pytest.approx([40 * 4 * maxent.FEATURES] * 2, rel=1e-4)
