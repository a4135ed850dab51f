import random

import pytest

from corpus_pipeline import drop_near_duplicates
from vigil.llm.templates import documents_without_boilerplate, drop_recurring_lines


def test_templates_stay_in_their_first_document_only(spark, documents):
    rng = random.Random(6)

    def prose():  # made-up lines
        return " ".join(rng.choice("abcdefghijklmnop") + str(rng.choice("qrstuvw")) * 3 for _ in range(14))

    own = [prose() for _ in range(8)]
    passage = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [
        f"{own[0]}\nPosted on 2021-05-06 by user@mail.org today\n{passage}",
        f"Posted on 1999-01-02 by other@site.com today\n{own[1]}\n{passage}",
        f"{own[2]}\nPlease see our page about cats for all the details now\nshort line\nshort line",
        f"{own[3]}\nPlease see our page about dogs for all the details now\n\nshort line",
        f"{own[4]}\n{own[5]}\n{own[4]}", None, "",
    ]
    docs = documents(list(enumerate(texts))).selectExpr("*", "1 AS n_dropped", "2 AS at", "3 AS leaf").coalesce(1)
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (own[1], 2), 2: (texts[2], 0), 3: (f"{own[3]}\n\nshort line", 1),
                   4: (texts[4], 0), 5: (None, 0), 6: ("", 0)}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_leaf_holds_several_templates_of_real_lines(documents):
    # made-up lines of ten words that start alike; those of one letter differ in a single word
    alike = [f"Please see our {' '.join(c + w for w in ('one', 'two', 'six', 'ten', 'red', 'sky'))} {end}"
             for c in "abcdef" for end in ("north", "south", "west")]
    # each pair shares three words of five, so a mixture of both would agree with either in four
    apart = [f"Was {c} that {c}{w}" for c in "ghijklmn" for w in ("are for", "ing nor")]
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(documents(list(enumerate(alike + apart))).coalesce(1)).collect()}
    assert got == {i: int(i < len(alike) and i % 3 > 0) for i in range(len(alike + apart))}


@pytest.mark.parametrize("docs_from", [2, 4])
def test_templates_equal_those_of_a_comparison_of_all_lines(documents, docs_from):
    rng = random.Random(5)
    lines = [[["see", "our", "new"] + [rng.choice("ab") for _ in range(rng.choice([1, 2, 4, 7, 9]))]
              for _ in range(rng.randint(0, 3))] for _ in range(60)]  # made-up

    def recurs(line, at):
        width = len(line) // 5
        fields = [slice(lo, lo + width) for lo in range(3, len(line), width or 99)
                  if width and len(line) - len(line[lo : lo + width]) >= 4]
        for field in [slice(0, 0), *fields]:
            rest = line[: field.start] + line[field.stop :]
            holders = [i for i, doc in enumerate(lines) if any(
                len(other) == len(line) and other[: field.start] + other[field.stop :] == rest for other in doc)]
            if len(holders) >= docs_from and holders[0] < at:
                return True
        return False

    texts = ["\n".join(map(" ".join, doc)) for doc in lines]
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(
        documents(list(enumerate(texts))).coalesce(1), docs_from=docs_from).collect()}
    assert got == {i: sum(recurs(line, i) for line in doc) for i, doc in enumerate(lines)}
    assert 0 < sum(got.values()) < sum(map(len, lines))


def test_a_crowded_leaf_keeps_unlike_lines(documents):
    rng = random.Random(9)
    # made-up lines that share their first three words, and one more that only its last word tells from line 0
    texts = ["Please see our " + " ".join(f"{rng.choice('abcdefgh')}{rng.choice('ijklmnop') * rng.randint(1, 9)}x" for _ in range(9))
             for _ in range(40_000)]
    texts.append(texts[0].rsplit(" ", 1)[0] + " other")
    got = drop_recurring_lines(documents(list(enumerate(texts))).coalesce(1)).where("n_dropped > 0").collect()
    assert [r.doc_id for r in got] == [40_000]


def test_very_long_lines_and_texts(documents):
    line = " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopq'[i % 7] * (i % 13)}" for i in range(300_000))  # made-up
    texts = [line, line + " more", line, "\n".join(["one two three four five"] * 20_000)]
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(documents(list(enumerate(texts))).coalesce(1)).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 0}


def test_short_lines_go_once_many_documents_hold_them(spark, documents):
    # made-up texts; "Chance words." stands in 19 of them, twice in each
    texts = [f"All rights reserved.\n{'Chance words.' if i else 'Other'}\nChance words.\n7 8 9 10 11" if i < 19 else
             " All  rights reserved.\n\n7 8 9 10 12" for i in range(20)]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(documents(list(enumerate(texts))).coalesce(1)).collect()}
    assert got == {i: (t, 0) if i == 0 else (t.split("\n", 1)[1], 1) for i, t in enumerate(texts)}


def test_stored_documents_keep_each_line_once(spark, small):
    before = spark.read.parquet(f"{small}/documents.parquet").collect()
    after = {r.doc_id: r for r in documents_without_boilerplate(spark, small).collect()}
    assert len(after) == len(before)
    seen, gone = {}, 0
    for r in before:
        left = after[r.doc_id].text.split("\n") if after[r.doc_id].text is not None else []
        gone += after[r.doc_id].n_dropped
        for line in left:
            if len(line.split()) >= 4 and not any(c in line for c in "*0123456789@"):
                assert seen.setdefault(line, r.doc_id) == r.doc_id, line
    kept = {line for r in after.values() for line in (r.text or "").split("\n")}
    lost = [line for r in before for line in (r.text or "").split("\n") if line not in kept]
    assert gone > 0 and len(lost) <= 0.2 * gone


@pytest.mark.parametrize("stage", [drop_recurring_lines, lambda docs: drop_near_duplicates(docs.sparkSession, docs, "")])
def test_rows_keep_their_numbers_when_files_are_split_anew(spark, documents, tmp_path, stage):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") + rng.choice("ijklmnop") * 3 for _ in range(80)) for _ in range(12)]  # made-up
    path = str(tmp_path / "documents")
    documents(list(enumerate(texts + texts))).repartition(4, "doc_id").write.parquet(path)
    result = stage(spark.read.parquet(path))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        left = [r.text for r in result.collect() if r.text]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sorted(left) == sorted(texts)
