import os

import numpy as np
import sentencepiece

from vigil.llm.pieces import PieceModel, Rebuilt, document_pieces, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_both_libraries_agree(spark, documents, small):
    got = document_pieces(spark, small).collect()
    assert len(got) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert sum(r.parity for r in got) >= 0.99 * len(got)
    assert sum(r.round_trip for r in got) >= 0.99 * len(got)


def test_odd_texts(spark, documents):
    original = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [None, "", "  two  spaces ", "\t\n", "\U0001f600 é́ 中", "<s> </s>", "x" * 3000]
    for r in encode_pieces(documents(list(enumerate(texts))), MODEL).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == original.encode(texts[r.doc_id] or "")
    assert encode_pieces(documents([]), MODEL).count() == 0


def test_words_are_encoded_once_as_in_whole_texts(monkeypatch):
    # made-up texts
    texts = ["one two, two", " one", "one ", "one  two", "▁one two▁ x", "", " ", "é́ 中 \U0001f600\U0001f600 \U0001f600", "\n one\ttwo",
             "one\x00two <s> <0x41> x"]
    for limit in (800_000, 2):
        rebuilt = Rebuilt(PieceModel.read(MODEL), limit)
        whole = [e.ids if t else [] for t, e in zip(texts, rebuilt.tokenizer.encode_batch_fast(texts, add_special_tokens=False))]
        for _ in range(2):
            for text, ids in zip(texts, whole):
                packed, back = rebuilt.both_ways([text])[0]
                assert np.frombuffer(packed, "<u4").tolist() == ids and back == rebuilt.decode([ids])[0]
    rebuilt = Rebuilt(PieceModel.read(MODEL))
    rebuilt.both_ways(["one two"])
    asked = []
    monkeypatch.setattr(rebuilt, "_encode", lambda t: asked.extend(t) or [[] for _ in t])
    assert rebuilt.both_ways(["two one two"])[0][1] == "two one two" and not asked
