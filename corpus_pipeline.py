"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the one before it stored. ``run`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import packing, quality, simhash, templates, toxicity
from vigil.session import cut_lineage

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose toxicity, learnt from the labels table, is ``TOXIC_FROM`` or more."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_documents(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents outside the quality limits of their language and source."""
    return quality.judge(cut_lineage(quality.measure(docs))).where("kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that earlier documents hold already, and documents left without any text by that."""
    cleaned = templates.drop_recurring_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.when(
        F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one stored first."""
    # stored, as another reading of the table may number its rows differently
    rows = cut_lineage(docs.select("*", F.monotonically_increasing_id().alias("_at")))
    groups = simhash.near_duplicates(rows, doc_id="_at")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_at"))
    return rows.join(first, "_at", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, placed into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(cut_lineage(packing.tokenized_pieces(docs, path)))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
