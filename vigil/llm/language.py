"""Language of a text by compression.

Text compresses best beside text of its own language. For every language a few labelled texts serve as
raw dictionaries of a zstandard compressor; a text belongs to the language that leaves it smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.text import held_out

UNKNOWN = "und"
BLOCK = 16_384  # bytes compressed at a time, so that the dictionary matters throughout a long text
SHELF = 65_536  # bytes in a dictionary


def learn(labelled: DataFrame, texts: int = 400, longest: int = 20_000) -> dict[str, list[bytes]]:
    """Dictionaries of every language in ``labelled`` (columns ``text`` and ``lang``).

    Reads at most ``texts`` texts of a language, picked by hash, and ``longest`` characters of each. They fill
    up to three dictionaries. Null, blank and repeated texts and null languages add nothing.
    """
    usable = labelled.select("lang", F.lower("text").alias("text")).where("lang is not null and trim(text) <> ''")
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = usable.withColumn("n", F.row_number().over(pick)).where(F.col("n") <= texts) \
        .select("lang", F.substring("text", 1, longest).alias("text"))
    found: dict[str, dict[str, None]] = {}
    for row in sample.orderBy("lang", "n").collect():
        found.setdefault(row.lang, {})[row.text] = None
    shelves = {}
    for lang, kept in sorted(found.items()):
        whole = " ".join(kept).encode()
        cuts = [whole[i : i + SHELF] for i in range(0, min(len(whole), 3 * SHELF), SHELF)]
        shelves[lang] = [c for c in cuts if len(c) == SHELF] or cuts[:1]
    return shelves


def _compressor(shelf: bytes, level: int, **options) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(shelf, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters.from_level(
        level, dict_size=len(shelf), source_size=BLOCK, write_content_size=False, write_dict_id=False, **options)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def language(text: Column, shelves: dict[str, list[bytes]], close: float = 0.04, narrow: float = 0.01) -> Column:
    """A struct ``lang``, ``score``, ``sure`` for every text.

    ``score`` is the share by which the best language's result is smaller than the runner-up's. Where it is
    under ``close``, slower compressors with all dictionaries decide; the answer is not ``sure`` where it
    stays under ``narrow``. Ties go to the first language in code-point order. Null texts and texts
    without a letter are ``und`` with score 0, as is everything if no language was learnt; with a single
    language its score is 1.
    """
    langs = list(shelves)

    @F.pandas_udf("lang string, score double, sure boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        quick = [[_compressor(shelves[lang][0], 6)] for lang in langs]
        careful = [[_compressor(s, 12, min_match=3) for s in shelves[lang]] for lang in langs]

        def measure(blocks: list[bytes], sets: list[list[zstandard.ZstdCompressor]]) -> tuple[int, float]:
            sizes = np.array([sum(len(c.compress(b)) for b in blocks for c in one) / len(one) for one in sets])
            best = int(sizes.argmin())
            rest = np.delete(sizes, best)
            return best, 1 - sizes[best] / rest.min() if len(rest) else 1.0

        def one(text: str | None) -> tuple[str, float, bool]:
            if text is None:
                return UNKNOWN, 0.0, False
            raw = text.lower().encode()
            blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]
            best, score = measure(blocks, quick)
            if score < close:
                best, score = measure(blocks, careful)
            return langs[best], score, score >= narrow

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "sure"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    if not langs:
        return unknown
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, judge(F.when(lettered, text))).otherwise(unknown)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; the rest are held out to test it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    aside = held_out(F.col("doc_id"), 5, 0)
    shelves = learn(docs.where(~aside))
    return docs.select("doc_id", aside.alias("held_out"), language(F.col("text"), shelves).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")
