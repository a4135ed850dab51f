"""Quality rules whose limits adapt to each language and source.

``measure`` describes every text with built-in functions. ``judge`` summarises the measures per
(language, source) in quantile sketches, merges the sketches upwards for groups too small to speak
for themselves, turns quartiles into fences and joins the fences back to the documents. A sketch is
a few kilobytes whatever the number of rows behind it, and is built before any shuffle, so a source
with a third of the corpus costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import words
from vigil.session import cut_lineage

SYMBOLS = r"[^#*$%&|<>]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts"]

#: Ratio, its least believable quartile distance, and whether a low value is suspicious too. The
#: distance keeps a group whose documents are nearly alike from rejecting ordinary variation.
RATIOS = {
    "chars_per_word": ("word_chars", 0.5, True),
    "symbols_per_word": ("n_symbols", 0.02, False),
    "repeats_per_word": ("n_repeat_words", 0.06, False),
    "shouts_per_word": ("n_shouts", 0.02, False),
}


def _repeat_words(windows: Column, ordered: Column) -> Column:
    """Words covered by windows found twice or more; ``ordered`` holds (window hash, position) sorted."""
    def twin(entry: Column, i: Column) -> Column:
        before, after = F.get(ordered, i - 1), F.get(ordered, i + 1)
        return F.coalesce(before.h == entry.h, F.lit(False)) | F.coalesce(after.h == entry.h, F.lit(False))

    starts = F.array_sort(F.transform(F.filter(ordered, twin), lambda e: e.i))
    # consecutive starts less than three words apart share words: each adds only what it covers alone
    summed = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc.n + F.least(F.lit(3), i - acc.last)).alias("n"), i.alias("last")))
    return F.when(F.size(windows) == 0, F.lit(0)).otherwise(summed.n).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` to every document.

    ``n_words`` counts words, ``word_chars`` their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` non-blank lines equal to an earlier one, ``n_repeat_words`` words
    inside three-word windows that occur twice or more in the text, ``n_shouts`` exclamation marks.
    A null text counts as empty: all measures are 0. A column of ``docs`` with one of these names is
    replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASURES]
    row = F.struct(*kept).alias("row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(row, words(body).alias("w"),
                        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    w = F.col("w")
    hashed = split.select(
        "row", F.size(w).cast("long").alias("n_words"), F.array_join(w, "").alias("joined"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(w) >= 3, F.transform(
            F.arrays_zip(w.alias("a"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))).alias("b"),
                         F.slice(w, 3, F.greatest(F.size(w), F.lit(1))).alias("c")),
            lambda t: F.xxhash64(t.a, t.b, t.c))).otherwise(F.array().cast("array<bigint>")).alias("padded"))
    windows = F.slice(F.col("padded"), 1, F.greatest(F.size("padded") - 2, F.lit(0)))
    # only a text in which some window recurs needs its windows sorted
    sortable = hashed.withColumn("windows", windows).withColumn(
        "windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows"))
        .otherwise(F.array().cast("array<bigint>")))
    ordered = sortable.withColumn("ordered", F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    joined = F.col("joined")
    return ordered.select(
        "row.*", "n_words", F.char_length(joined).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(joined, SYMBOLS, "")).cast("long").alias("n_symbols"), "n_dup_lines",
        _repeat_words(F.col("windows"), F.col("ordered")).alias("n_repeat_words"),
        F.char_length(F.regexp_replace(joined, "[^!]+", "")).cast("long").alias("n_shouts"))


def fences(measured: DataFrame, reach: float = 8.0, least_rows: int = 200) -> DataFrame:
    """Lowest and highest accepted value of each ratio per (lang, source).

    The fence lies ``reach`` quartile distances outside the quartiles. Groups of fewer than
    ``least_rows`` documents take the merged sketches of their language, and languages that small
    those of the whole table.
    """
    ratio = {r: F.try_divide(F.col(m), F.col("n_words")) for r, (m, _, _) in RATIOS.items()}
    groups = measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(r) for r, c in ratio.items()])

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATIOS])

    all_rows = merged().select(F.struct("n", *RATIOS).alias("world"))
    langs = merged("lang").select(F.col("lang").alias("of"), F.struct("n", *RATIOS).alias("tongue"))
    wide = (groups.join(langs, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(all_rows))  # one row
            .withColumn("own", F.when(F.col("n") >= least_rows, F.struct("n", *RATIOS))
                        .when(F.col("tongue.n") >= least_rows, F.col("tongue")).otherwise(F.col("world"))))
    limits = []
    for r, (_, spread, two_sided) in RATIOS.items():
        q1, q3 = (F.kll_sketch_get_quantile_double(F.col(f"own.{r}"), F.lit(q)) for q in (0.25, 0.75))
        margin = reach * F.greatest(q3 - q1, F.lit(spread))
        limits += [(q3 + margin).alias(f"{r}_high")] + ([(q1 - margin).alias(f"{r}_low")] if two_sided else [])
    return wide.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge(measured: DataFrame, reach: float = 8.0, least_rows: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents, which need ``lang`` and ``source``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. ``kept``: not
    ``base_failed`` and every ratio within its group's fences. Null languages and sources form
    groups of their own. ``measured`` is read twice, so pass a stored table.
    """
    limits = fences(measured, reach, least_rows)
    inside = F.lit(True)
    for r, (m, _, two_sided) in RATIOS.items():
        value = F.try_divide(F.col(m), F.col("n_words"))
        inside = inside & (value <= F.col(f"{r}_high"))
        if two_sided:
            inside = inside & (value >= F.col(f"{r}_low"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = measured.drop("base_failed", "kept")
    own = rows.columns
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return (rows.join(limits, same, "left")
            .select(*[F.col(f"`{c}`") for c in own], failed.alias("base_failed"),
                    (~failed & F.coalesce(inside, F.lit(True))).alias("kept")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    measured = cut_lineage(measure(docs).drop("text"))
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept", "n_shouts", "lang", "source")
