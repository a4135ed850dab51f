"""Toxicity of documents by multiple-instance learning.

Labels mark whole documents, yet a document is toxic because of a few sentences. Each sentence gets a
probability of its own, and a document is toxic unless all its sentences are harmless (noisy-or). The
sentence model is trained through that formula from the document labels alone, so afterwards it can
point at the offending sentences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import held_out
from vigil.session import cut_lineage

SENTENCE = re.compile(r"[^.!?\n]+")
TRIM = ".,;:!?\"'()[]{}<>|*#$%&/\\-_"
OFFENDING = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
JUDGED = "toxicity double, offending array<struct<start:int,end:int,score:double>>"


def _terms(chunk: str) -> tuple[int, ...]:
    """Hashes of a word and of its first four and five letters, which inflected forms share."""
    word = chunk.strip(TRIM).lower()
    if not word:
        return ()
    forms = {word, "4" + word[:4]} | ({"5" + word[:5]} if len(word) > 4 else set())
    return tuple(sorted(zlib.crc32(f.encode("utf-8", "surrogatepass")) for f in forms))


class Evidence(dict):
    """What a model knows of each white-space separated chunk, worked out once; emptied at ``limit``."""

    def __init__(self, value, limit: int = 50_000):
        self.value, self.limit = value, limit

    def __missing__(self, chunk: str):
        if len(self) >= self.limit:
            self.clear()
        self[chunk] = found = self.value(_terms(chunk))
        return found


def _labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of ``per_class`` labelled documents a class at most, the first by hashed id, with weights."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = cut_lineage(known.where(~held_out(F.col("doc_id"), 4, 2)))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              .withColumn("weight", F.lit(n / min(n, per_class))) for c, n in sizes.items() if c in (0, 1)]
    if len(chosen) < 2:
        return None
    sample = chosen[0].unionByName(chosen[1]).withColumnRenamed("doc_id", "of")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("of"))  # 2 * per_class ids
    return cut_lineage(texts.select("text", F.col("toxic").cast("int").alias("toxic"), "weight").where("text IS NOT NULL"))


def _telling_terms(sample: DataFrame, n_terms: int, least_docs: int) -> np.ndarray:
    """The terms whose presence differs most between toxic and other documents."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        evidence = Evidence(lambda terms: terms)
        for frame in frames:
            for lo in range(0, len(frame), 500):
                part = frame.iloc[lo : lo + 500]
                found = [np.unique(np.fromiter((t for c in set(text.split()) for t in evidence[c]), np.int64))
                         for text in part["text"]]
                size = [len(f) for f in found]
                terms, at = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_inverse=True)
                toxic = np.repeat(part["toxic"].to_numpy() == 1, size)
                yield pd.DataFrame({"term": terms, "bad": np.bincount(at[toxic], minlength=len(terms)),
                                    "good": np.bincount(at[~toxic], minlength=len(terms))})

    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = (F.sum(c) / F.lit(max(1, n.get(k, 0))) for c, k in (("bad", 1), ("good", 0)))
    gap = (bad - good) * (bad - good) / (bad + good)
    top = (sample.mapInPandas(count, "term long, bad long, good long").groupBy("term")
           .agg(gap.alias("gap"), F.sum(F.col("bad") + F.col("good")).alias("docs"))
           .where(F.col("docs") >= least_docs).orderBy(F.desc("gap"), "term").limit(n_terms))
    return np.sort(np.array([r.term for r in top.select("term").collect()], dtype=np.int64))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 6_000, n_terms: int = 4_096, least_docs: int = 3,
        steps: int = 400) -> dict[int, float]:
    """Train the sentence model; returns term weights, with the bias under -1 and the leak under -2.

    Learns from ``per_class`` labelled documents of each class at most (weighted back to the true class
    sizes), chosen by hashed id among those outside the held-out quarter. Their telling terms are
    found by counting in Spark; the driver then sees only the sentences that hold such terms. Without
    documents of both classes, the model is only the share of toxic labels.
    """
    sample = _labelled_sample(docs, labels, per_class)
    terms = _telling_terms(sample, n_terms, least_docs) if sample is not None else np.empty(0, np.int64)
    if not len(terms):
        share = labels.where(~held_out(F.col("doc_id"), 4, 2)).agg(F.avg("toxic")).first()[0] or 0.0
        return {-1: 0.0, -2: float(min(max(share, 1e-4), 0.99))}
    index = {int(t): i for i, t in enumerate(terms)}

    def sentences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        evidence = Evidence(lambda found: tuple(index[t] for t in found if t in index))
        for frame in frames:
            # a sentence that a text repeats counts once, so no text brings more than it has patterns
            found = [sorted({tuple(sorted({i for c in s.split() for i in evidence[c]})) for s in SENTENCE.findall(text)}
                            - {()}) for text in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "weight": frame["weight"],
                                "sentences": [[list(s) for s in f] for f in found]})

    rows = sample.mapInPandas(sentences, "toxic int, weight double, sentences array<array<int>>").collect()
    flat = [(d, s) for d, r in enumerate(rows) for s in r.sentences]
    doc = np.array([d for d, _ in flat], dtype=np.int64)
    term = np.array([i for _, s in flat for i in s], dtype=np.int64)
    of = np.repeat(np.arange(len(flat)), [len(s) for _, s in flat])
    y, weight = np.array([r.toxic for r in rows]), np.array([r.weight for r in rows])
    weight = weight / weight.sum()
    x = np.zeros(len(terms) + 2)  # term weights, bias, log-odds of the leak
    x[-2:] = -2.0, -4.0
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = np.bincount(of, x[term], minlength=len(flat)) + x[-2]
        leak = 1 / (1 + np.exp(-x[-1]))
        harmless = -np.bincount(doc, np.logaddexp(0, z), minlength=len(y)) + np.log1p(-leak)
        pull = np.where(y == 1, np.exp(harmless) / np.maximum(-np.expm1(harmless), 1e-9), -1.0) * weight
        at_z = -pull[doc] / (1 + np.exp(-z))
        slope = np.concatenate([np.bincount(term, at_z[of], minlength=len(terms)), [at_z.sum(), -pull.sum() * leak]])
        slope[:-2] += 1e-5 * x[:-2]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return {int(t): float(w) for t, w in zip(terms, x)} | {-1: float(x[-2]), -2: float(1 / (1 + np.exp(-x[-1])))}


def score_documents(docs: DataFrame, model: dict[int, float], text: str = "text", offending_from: float = 0.3) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending`` to every document.

    ``offending`` lists the sentences whose own probability is ``offending_from`` or more, as character
    positions and probability. Null and blank texts get the leak, the score of a text without evidence.
    Columns of ``docs`` with one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand weights

    @F.arrow_udf(JUDGED)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        bias, leak = weights[-1], weights[-2]
        evidence = Evidence(lambda terms: tuple((t, weights[t]) for t in terms if t in weights))

        def judge(body: str) -> tuple[float, list[dict]]:
            hits = {c for c in set(body.split()) if evidence[c]}
            if not hits:
                return leak, []
            log_harmless, found = np.log1p(-leak), []
            seen = {}
            for m in SENTENCE.finditer(body):
                known = {t: w for c in m[0].split() for t, w in evidence[c]}
                if known:
                    z = bias + sum(known.values())
                    p = 1 / (1 + np.exp(-z))
                    seen[frozenset(known)] = np.logaddexp(0, z)
                    if p >= offending_from:
                        found.append({"start": m.start(), "end": m.end(), "score": float(p)})
            return float(-np.expm1(log_harmless - sum(seen.values()))), found

        for batch in texts:
            judged = [judge(t.as_py() or "") for t in batch]
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in judged], pa.float64()),
                                              pa.array([f for _, f in judged], OFFENDING)], names=["toxicity", "offending"])

    rows = docs.drop("toxicity", "offending")
    judged = score.asNondeterministic()(F.col(f"`{text}`"))  # a filter on the score must not work it out again
    return rows.withColumn("toxicity", judged).select(
        *[F.col(f"`{c}`") for c in rows.columns], "toxicity.toxicity", "toxicity.offending")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "offending")
