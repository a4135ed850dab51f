import re
from collections import Counter

import pytest

from vigil.llm.quality import judge, measure, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    w = WORD.findall(text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    grams = Counter(zip(w, w[1:], w[2:]))
    inside = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for j in (i, i + 1, i + 2)}
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(inside))


# made-up texts for the test: blank, odd white space, repeats, symbols and characters beyond the first plane
ODD = [None, "", " \n\t", "a", "a b", "a a a a", "a b c a b c a", "x\x0by\x1cz \U0001f600 é é", "# a\n\n# a\n#b |<>",
       "\n".join(["one two three four"] * 3 + ["five"]), "a b c d a b c", "p " * 5000 + "q"]


def test_measures_match_counting_by_hand(spark, documents, small):
    stored = spark.read.parquet(f"{small}/documents.parquet").limit(300)
    docs = documents(list(enumerate(ODD))).unionByName(stored.selectExpr("doc_id + 1000 doc_id", "text", "lang",
                                                                        "source", "n_chars"))
    for r in measure(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == by_hand(r.text), r.text


def test_adaptive_fences_keep_ordinary_and_drop_odd_texts(spark, documents):
    plain = [(i, " ".join(f"w{(i * 7 + j * (i % 5 + 1)) % 997}" for j in range(60 + i % 9))) for i in range(900)]
    odd = [(2000, " ".join(f"w{j}#*$%" for j in range(80))), (2001, "short text"), (2002, "ab cd ef gh " * 40)]
    got = {r.doc_id: r for r in judge(measure(documents(plain + odd))).collect()}
    assert len(got) == 903
    assert all(got[i].kept for i, _ in plain)
    assert not got[2000].kept and not got[2000].base_failed
    assert got[2001].base_failed and got[2002].base_failed and not got[2002].kept


def test_clashing_columns_empty_table_and_repeated_rows(spark, documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, None)]).selectExpr("*", "7 AS n_words", "'x' AS kept", "1 AS w",
                                                                        "2 AS own", "3 AS n")
    rows = judge(measure(docs)).collect()
    assert sorted(r.n_words for r in rows) == [0, 2, 2] and not any(r.kept for r in rows)
    assert judge(measure(documents([]))).count() == 0


def test_verdicts_spare_good_documents(spark, small):
    got = quality_verdicts(spark, small).join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    good = got.where("quality = 1 AND NOT base_failed")
    assert good.where("NOT kept").count() <= 0.01 * good.count()
    bad = got.where("quality = 0")
    assert bad.where("NOT kept").count() == pytest.approx(bad.count(), rel=0.35)
