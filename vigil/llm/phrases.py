"""Phrases whose words belong together, from exact counts of all word sequences.

Every shard of text becomes a weighted acyclic automaton: its paths are the sequences of up to three words,
the weight at the end of a path says how often the sequence occurs. Automata are cut into ranges of the first
two words' hashes, and Spark brings each range's pieces together, where they are united and their weights
summed. Only paths frequent enough to matter leave a range; the parts of a phrase, being at least as
frequent, are among them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import cut_lineage

DEPTH = 3
BREAK = "\n"  # stands between pieces of text
SHARD = 1_000_000  # words counted at a time; below 2^21, so that three word numbers fit 63 bits


@dataclass
class Automaton:
    """Word sequences with weights: level k holds the k-th word of each path, in order, with ``fan`` arcs onwards.

    ``symbols`` are the distinct words in byte order. ``levels`` has, for each depth, the arcs' symbol numbers,
    their weights (0 where a path only passes through) and how many arcs follow each.
    """

    symbols: pa.Array
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, symbols: pa.Array, paths: np.ndarray, weights: np.ndarray) -> Automaton:
        """From sorted distinct paths; a path's word numbers, counted from 1, are the digits of one integer, 0 ends it."""
        base = len(symbols) + 1
        levels, above = [], None
        for depth in range(DEPTH):
            unit = base ** (DEPTH - 1 - depth)
            here = paths // unit
            reach = here % base > 0
            nodes, first = np.unique(here[reach], return_index=True)
            ends = (paths % unit == 0)[reach][first]
            levels.append([(nodes % base).astype(np.int32), np.where(ends, weights[reach][first], 0), None])
            if depth:
                levels[-2][2] = np.bincount(np.searchsorted(above, nodes // base), minlength=len(above)).astype(np.int32)
            above = nodes
        levels[-1][2] = np.zeros(0, np.int32)
        return cls(symbols, [tuple(level) for level in levels])

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The inverse of :meth:`build`: sorted paths with their weights."""
        base = len(self.symbols) + 1
        found, weights, prefix = [], [], np.zeros(1, np.int64)
        fan = np.array([len(self.levels[0][0])])
        for depth, (symbol, weight, onwards) in enumerate(self.levels):
            prefix = np.repeat(prefix, fan) * base + symbol
            found.append(prefix[weight > 0] * base ** (DEPTH - 1 - depth))
            weights.append(weight[weight > 0])
            fan = onwards
        path, weight = np.concatenate(found), np.concatenate(weights)
        order = np.argsort(path, kind="stable")
        return path[order], weight[order]

    def dump(self) -> bytes:
        """Compressed bytes; numbers are stored plane by plane, as most of their high bytes are zero."""
        words = BREAK.join(self.symbols.to_pylist()).encode()
        columns = [np.ascontiguousarray(column, "<u4") for level in self.levels for column in level]
        sizes = np.array([len(words), *map(len, columns)], "<u4")
        planes = [column.view(np.uint8).reshape(-1, 4).T.tobytes() for column in columns]
        return zstandard.compress(b"".join([sizes.tobytes(), words, *planes]), 1)

    @classmethod
    def load(cls, data: bytes) -> Automaton:
        raw = zstandard.decompress(data)
        n_words, *sizes = np.frombuffer(raw, "<u4", 1 + 3 * DEPTH).tolist()
        at = 4 * (1 + 3 * DEPTH)
        words = pc.split_pattern(pa.array([raw[at : at + n_words].decode()]), BREAK).flatten()
        at += n_words
        columns = []
        for size in sizes:
            planes = np.frombuffer(raw, np.uint8, 4 * size, at).reshape(4, size)
            columns.append(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))
            at += 4 * size
        return cls(words, [tuple(columns[3 * d : 3 * d + 3]) for d in range(DEPTH)])


def _ordered(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words in byte order, and the place of each given word among them, from 1."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(pa.array(order)), place[coded.indices.to_numpy(zero_copy_only=False)]


def _restricted(symbols: pa.Array, paths: np.ndarray, weights: np.ndarray) -> Automaton:
    """An automaton of some sorted paths that carries only the words they use."""
    base = len(symbols) + 1
    digits = [paths // base**d % base for d in reversed(range(DEPTH))]
    used = np.unique(np.concatenate(digits))
    used = used[used > 0]
    place = np.zeros(base, np.int64)
    place[used] = np.arange(1, len(used) + 1)
    new = len(used) + 1
    return Automaton.build(symbols.take(pa.array(used - 1)), sum(place[d] * new**k for d, k in zip(digits, (2, 1, 0))), weights)


def _summed(paths: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct paths with their summed weights, or counts if there are none."""
    if weights is None:
        paths = np.sort(paths)
        starts = np.flatnonzero(np.diff(paths, prepend=-1))
        return paths[starts], np.diff(starts, append=len(paths))
    order = np.argsort(paths, kind="stable")
    paths = paths[order]
    starts = np.flatnonzero(np.diff(paths, prepend=-1))
    return paths[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights


def union(parts: Iterable[Automaton]) -> Automaton:
    """One automaton with the paths of all parts, weights summed."""
    parts = list(parts)
    symbols, place = _ordered(pa.concat_arrays([p.symbols for p in parts]))
    base = len(symbols) + 1
    if base**DEPTH >= 2**63:
        raise OverflowError("a range holds over two million distinct words; use smaller ranges")
    found, at = [], 0
    for part in parts:
        own = np.concatenate([[0], place[at : at + len(part.symbols)]])
        at += len(part.symbols)
        paths, weights = part.paths()
        old = len(part.symbols) + 1
        found.append((sum(own[paths // old**k % old] * base**k for k in range(DEPTH)), weights))
    return Automaton.build(symbols, *_summed(*(np.concatenate(x) for x in zip(*found))))


def _tokens(texts: pa.Array) -> pa.Array:
    """The lower-case words of all texts in order, with a break after every piece of a text."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    apart = pc.replace_substring_regex(lower, r"[.,;:!?\n\x0B\f\r]+", f" {BREAK} ")
    ended = pc.binary_join_element_wise(apart, BREAK, " ")
    words = pc.split_pattern_regex(ended, r"[ \t]+").flatten()
    return words.filter(pc.not_equal(words, ""))


def _shard(tokens: pa.Array, lo: int, hi: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Symbols, paths and counts of the sequences that start in ``tokens[lo:hi]``."""
    symbols, place = _ordered(tokens.slice(lo, hi - lo + DEPTH - 1))
    base = len(symbols) + 1
    stop = pc.index(symbols, BREAK).as_py() + 1
    place = np.concatenate([place, np.full(DEPTH, stop)])
    one, two, three = (place[k : k + hi - lo] for k in range(DEPTH))
    one_ok = one != stop
    two_ok = one_ok & (two != stop)
    three_ok = two_ok & (three != stop)
    paths = [one[one_ok] * base**2, (one * base + two)[two_ok] * base, ((one * base + two) * base + three)[three_ok]]
    return symbols, *_summed(np.concatenate(paths))


def _ranges(symbols: pa.Array, paths: np.ndarray, n: int) -> np.ndarray:
    """The range, of ``n``, of every path: by the hashes of its first two words."""
    base = len(symbols) + 1
    hashes = np.concatenate([np.zeros(1, np.uint64), pd.util.hash_array(np.array(symbols.to_pylist(), object), categorize=False)])
    mixed = hashes[paths // base**2] * np.uint64(0x9E3779B97F4A7C15) + hashes[paths // base % base]
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) * np.uint64(n) >> np.uint64(31)).astype(np.int64)


def sequence_counts(docs: DataFrame, least: int = 10, range_bytes: int = 16 << 20) -> tuple[DataFrame, DataFrame]:
    """Frequent word sequences and the number of words, per language.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). The first result has ``lang``, ``phrase`` (one to three
    words joined by spaces), ``words`` and ``n`` of at least ``least``; the second ``lang`` and ``total``. There is
    a range for every ``range_bytes`` of text, so a range's size does not grow with the input.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    n_ranges = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / range_bytes))

    def cut(lang: str, waiting: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        tokens = pa.concat_arrays(waiting)
        for lo in range(0, len(tokens), SHARD):
            symbols, paths, counts = _shard(tokens, lo, min(lo + SHARD, len(tokens)))
            of = _ranges(symbols, paths, n_ranges)
            order = np.argsort(of, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
                if len(part):
                    data = _restricted(symbols, paths[part], counts[part]).dump()
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "range": [int(of[part[0]])], "automaton": [data]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.Array]] = {}
        held = 0
        for batch in batches:
            for b in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                for lang in b["lang"].unique().to_pylist():
                    words = _tokens(b["text"].filter(pc.equal(b["lang"], lang)))
                    waiting.setdefault(lang, []).append(words)
                    held += len(words)
                if held >= SHARD:
                    for lang, words in waiting.items():
                        yield from cut(lang, words)
                    waiting, held = {}, 0
        for lang, words in waiting.items():
            yield from cut(lang, words)

    def unite(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        whole = union(Automaton.load(a.as_py()) for a in pieces["automaton"])
        paths, weights = whole.paths()
        base = len(whole.symbols) + 1
        total = int(weights[paths % base**2 == 0].sum())
        paths, weights = paths[weights >= least], weights[weights >= least]
        digits = [paths // base**d % base for d in reversed(range(DEPTH))]
        words = [whole.symbols.take(pa.array(d - 1, mask=d == 0)) for d in digits]
        phrase = pc.binary_join_element_wise(*words, " ", null_handling="skip")
        size = sum((d > 0).astype(np.int32) for d in digits)
        lang = key[0].as_py()
        return pa.table({"lang": [lang] * (len(paths) + 1), "phrase": pa.concat_arrays([phrase.cast("string"), pa.array([None], "string")]),
                         "words": np.append(size, 0).astype(np.int32), "n": np.append(weights, total).astype(np.int64)})

    found = cut_lineage(texts.mapInArrow(count, "lang string, range long, automaton binary").groupBy("lang", "range")
                        .applyInArrow(unite, "lang string, phrase string, words int, n long"))
    return found.where("words > 0"), found.where("words = 0").groupBy("lang").agg(F.sum("n").alias("total"))


def _words(phrase: Column, start: int, n) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, n), " ")


def phrases(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, best first.

    Cutting a phrase that occurs a times into parts that occur l and r times gives the score
    floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts, ties to the earliest. Phrases found
    under ``least`` times are no candidates, nor are those that make up a part of a longer candidate with
    at least ``covered`` percent of their count. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``. Null and blank texts add nothing, repeated rows count each
    time, null languages are ``und``, and an empty table gives no rows.
    """
    counts, totals = sequence_counts(docs, least)
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")
    inner = candidates.where("words > 2").select("lang", "a", F.explode(F.array(
        _words(F.col("phrase"), 1, 2), _words(F.col("phrase"), 2, 2))).alias("phrase"))
    cover = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = candidates.join(cover, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    cuts = kept.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "*", _words(F.col("phrase"), 1, F.col("k")).alias("left"), _words(F.col("phrase"), F.col("k") + 1, 3).alias("right"))
    parts = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    wide = lambda name: F.col(name).cast("decimal(14,0)")
    scored = cuts.join(parts("left", "l"), ["lang", "left"]).join(parts("right", "r"), ["lang", "right"]) \
        .withColumn("top", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")) \
        .withColumn("bottom", wide("l") * wide("r")).withColumn("score", F.expr("top div bottom"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return phrases(spark.read.parquet(f"{root}/documents.parquet"))
