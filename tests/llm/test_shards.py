import zlib
from collections import Counter

import numpy as np

from vigil.llm.shards import communication_matrix, document_shards, shuffle_into_shards


def test_matrix_has_exact_margins_and_uniform_law():
    rows = [5, 0, 7, 11]
    seen = np.zeros((4, 3))
    for seed in range(3000):
        m = communication_matrix(rows, 3, seed)
        assert m.min() >= 0 and list(m.sum(axis=1)) == rows and list(m.sum(axis=0)) == [8, 8, 7]
        seen += m
    assert np.allclose(seen / 3000, np.outer(rows, [8, 8, 7]) / 23, atol=0.12)


def test_every_place_is_equally_likely(spark):
    df = spark.range(0, 12, numPartitions=3).selectExpr("id", "'x' AS shard", "1 AS `slice`", "2 AS at")
    first = Counter()
    for seed in range(30):
        rows = shuffle_into_shards(df, 4, seed=seed, slice_rows=2).collect()
        assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(4) for k in range(3)]
        assert sorted(r.id for r in rows) == list(range(12))
        first[next(r.id for r in rows if (r.shard, r.slot) == (0, 0))] += 1
    assert len(first) >= 7


def test_documents_keep_rows_and_texts(spark, documents, small):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = document_shards(spark, small).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots))) and abs(len(slots) - len(docs) / 8) < 1
    for r in got:
        raw = docs[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    odd = documents([(None, None), (1, "a"), (1, "a")])
    assert shuffle_into_shards(odd, 8).count() == 3
    assert shuffle_into_shards(odd.limit(0), 8).count() == 0
