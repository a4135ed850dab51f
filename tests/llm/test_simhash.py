import random

import xxhash

from vigil.llm.links import components
from vigil.llm.simhash import linked_fingerprints, near_duplicates


def by_hand(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 340)] + [(339, 5), (901, 900)]
    random.Random(2).shuffle(chain)
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == groups(chain, {n for e in chain for n in e})


def test_every_link_within_two_bits_is_found(spark):
    rng = random.Random(4)
    prints = {0, -1, 1 << 62, -(2**63)}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            prints.add((p ^ (1 << 63) if p >> 63 else p) - (2**63 if p >> 63 else 0))
            for _ in range(rng.randrange(1, 4)):
                p ^= 1 << rng.randrange(64)
    links = [(a, b) for a in prints for b in prints if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2]
    got = {r.node: r.component for r in linked_fingerprints(
        spark.createDataFrame([(p,) for p in prints], "bits long")).collect()}
    assert got == groups(links, {n for e in links for n in e})


def test_documents_match_brute_force(spark, small, documents):
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").limit(250).collect()]
    odd = [(5000, None), (5001, ""), (5002, "AÉ b"), (5003, "aÉ B"), (5004, "one two"), (5005, " \n")]
    docs = dict(stored + odd)
    prints = {i: by_hand(t) for i, t in docs.items()}
    links = [(a, b) for a in docs for b in docs if a < b and bin(prints[a] ^ prints[b]).count("1") <= 2]
    want = groups(links, docs)
    got = near_duplicates(documents(list(docs.items()))).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in docs}
    assert near_duplicates(documents([])).count() == 0
    assert [r.component_id for r in near_duplicates(documents([(None, "a"), (3, "a"), (3, "a")])).collect()] == [3, 3, 3]
