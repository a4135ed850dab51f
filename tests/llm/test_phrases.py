import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from vigil.llm import phrases as ph


def brute(rows, least=10, top=2000):
    """The same phrases by plain counting."""
    counts = {}
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            w = re.findall("[^\x20\x09]+", piece)
            c = counts.setdefault(lang or "und", Counter())
            c.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            longer = [v for q, v in f.items() if len(q) > len(p) and v >= least and p in [q[i : i + len(p)] for i in range(len(q))]]
            if len(p) > 1 and a >= least and not any(100 * v >= 50 * a for v in longer):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -s))
    return out


def test_phrases_match_plain_counting(spark, monkeypatch):
    rnd = random.Random(1)
    words = ["the", "The", "New", "york", "city", "ÉTÉ", "été", "of", "x\x00y", "a\x0bb", "…", "😀", "de"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "! "]
    rows = [("".join(rnd.choice(words) + rnd.choice(marks) for _ in range(rnd.randrange(40))), rnd.choice(["en", "fr", None]))
            for _ in range(400)]
    rows += [("new york city " * 300, "en"), (None, "en"), ("", "de"), (" .. ", None), ("new york", "en"), ("new york", "en")]
    df = spark.createDataFrame(rows, "text string, lang string").withColumn("n", ph.F.lit(1)).repartition(3)
    want = brute(rows)
    assert {tuple(r) for r in ph.phrases(df).collect()} == want and len(want) > 50
    # many small ranges give the same counts
    few, _ = ph.sequence_counts(df)
    many, _ = ph.sequence_counts(df, range_bytes=500)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))
    assert ph.phrases(df.limit(0)).count() == 0


def test_small_shards_lose_no_sequence(monkeypatch):
    words = ph._tokens(pa.array(["a b c a b c. a b", None, "b c a"]))
    whole = ph._restricted(*ph._shard(words, 0, len(words)))
    cuts = [ph._restricted(*ph._shard(words, i, min(i + 2, len(words)))) for i in range(0, len(words), 2)]
    joined = ph.union(ph.Automaton.load(c.dump()) for c in cuts)

    def listed(a):
        base = len(a.symbols) + 1
        names = ["", *a.symbols.to_pylist()]
        return {tuple(names[p // base**d % base] for d in (2, 1, 0)): w for p, w in zip(*(x.tolist() for x in a.paths()))}

    assert listed(joined) == listed(whole)
    assert listed(whole)[("a", "b", "c")] == 2 and listed(whole)[("a", "b", "")] == 3
    assert np.all(whole.levels[1][1] > 0)
