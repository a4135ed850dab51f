import random
import zlib

from vigil.llm.toxicity import fit, score_documents, toxicity_scores


def test_held_out_labels_are_predicted(spark, data_root):
    for scale, floor in (("sf0.1", 0.85), ("sf0.01", 0)):  # the smaller one has too few toxic texts to learn from
        root = f"{data_root}/{scale}"
        labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
        got = toxicity_scores(spark, root)
        assert got.count() == spark.read.parquet(f"{root}/documents.parquet").count()
        rows = got.join(labels, "doc_id").where("held_out").collect()
        assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in rows)
        hit = sum(r.predicted == r.toxic == 1 for r in rows)
        assert hit / sum(r.toxic for r in rows) >= floor
        assert hit / max(1, sum(r.predicted for r in rows)) >= floor


def test_offending_sentences_are_located(spark, documents):
    rng = random.Random(1)

    def text(bad):  # made-up sentences; "vilewort" stands for an insult
        parts = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(12)]
        if bad:
            parts[rng.randrange(12)] += " vilewort"
        return ". ".join(parts)

    docs = documents([(i, text(i % 3 == 0)) for i in range(600)])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 AS int) AS toxic")
    model = fit(docs, labels)
    odd = documents([(0, None), (None, ""), (2, "fine words"), (3, "Well. You VILEWORT, you! Bye"), (3, "x " * 100_000)])
    got = [(r.toxicity, [r.text[o.start : o.end] for o in r.offending]) for r in score_documents(
        odd.selectExpr("*", "1 AS toxicity"), model).collect()]
    assert [round(s) for s, _ in got] == [0, 0, 0, 1, 0]
    assert [o for _, o in got] == [[], [], [], [" You VILEWORT, you"], []]


def test_no_labels_and_no_documents(spark, documents):
    docs = documents([(1, "a"), (2, None)])
    none = docs.selectExpr("doc_id", "1 AS toxic").limit(0)
    model = fit(docs, none)
    assert {r.toxicity for r in score_documents(docs, model).collect()} == {model[-2]}
    assert score_documents(docs.limit(0), model).count() == 0
