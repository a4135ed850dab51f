import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from vigil.llm.packing import pack, packed_documents, plan_places, tokenized_pieces

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def places(counts, sequence):
    runs = defaultdict(list)
    for length, rank, first, each, offset in plan_places(counts, sequence).tolist():
        runs[length].append((rank, first, each, offset))
    for length, n in counts.items():
        for r in range(n):
            rank, first, each, offset = max(x for x in runs[length] if x[0] <= r)
            yield first + (r - rank) // each, offset + (r - rank) % each * length, length


def check_gapless(rows, sequence):
    by = defaultdict(list)
    for s, offset, length in rows:
        by[s].append((offset, length))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= sequence
    return len(by)


def best_fit(lengths, sequence):
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        i = min(fits, key=free.__getitem__) if fits else len(free)
        free += [sequence] * (i == len(free))
        free[i] -= n
    return len(free)


def test_plan_equals_best_fit_over_single_pieces():
    rng = random.Random(3)
    for case in range(60):
        sequence = rng.choice([7, 20, 64])
        lengths = [min(sequence, 1 + int(rng.expovariate(4 / sequence))) for _ in range(rng.choice([0, 1, 9, 150]))]
        used = check_gapless(places(Counter(lengths), sequence), sequence)
        assert used == best_fit(lengths, sequence)


def test_documents_round_trip(spark, documents, small):
    tokenizer = Tokenizer.from_file(FILE)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = defaultdict(list)
    rows = packed_documents(spark, small).collect()
    for r in rows:
        got[r.doc_id].append(r)
    used = check_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 4096)
    assert used <= 1.01 * -(-sum(r.length for r in rows) // 4096) + 1
    for i, text in docs.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        cuts = [ids[k : k + 4096] for k in range(0, len(ids), 4096)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got.pop(i)) == [
            (k, 4096 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)]
    assert not got


def test_odd_texts(spark, documents):
    # made-up texts: odd white space, combining marks, special-token strings
    texts = [None, "", " \n ", "a b c\x1cd é ́f", "x<|endoftext|>y Don't 12\x85\x0b3", "Σας ΟΔΟΣ. é. É,, ½! x’. ’. 3.5, it's.'t", "z " * 9000,
             "<|ENDOFTEXT|>x straße İstanbul ŒUVRE ª ʰb ǅa 漢字 हिन्दी Ｆｕｌｌ e\u0301t\u00e9"]
    tokenizer = Tokenizer.from_file(FILE)
    pieces = tokenized_pieces(documents([*enumerate(texts), (1, ""), (None, "b")]), FILE)
    for i, text in enumerate(texts):
        if i != 1:
            parts = sorted((r.piece, bytes(r.ids)) for r in pieces.where(f"doc_id = {i}").collect())
            ids = np.frombuffer(b"".join(p for _, p in parts), dtype="<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    packed = pack(pieces, group_rows=2)
    assert packed.count() == pieces.count()
    assert pack(pieces.limit(0)).count() == 0
