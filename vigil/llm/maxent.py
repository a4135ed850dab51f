"""Language-model scores from a hashed maximum-entropy model.

The next word is predicted in two steps, its class and then the member of the class, each a softmax over
64 outcomes. Features are the previous word, the word before it (a skip feature) and both together, hashed
into the rows of one weight table. Training compares, for every feature row, how often each outcome
occurred with how often the model expected it, and moves the weights by the difference of the logarithms
(iterative scaling). The counts are summed by Spark over all training documents.

Frequent words are outcomes of their own. The others share buckets by their last letters and are told
apart inside a bucket by their frequency, which is joined in by word, so the vocabulary may have any size.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.text import held_out
from vigil.session import cut_lineage

WIDTH = 64
BUCKETS = 256
#: Outcomes with a number of their own: the end of a text, then the most frequent words.
FREQUENT = WIDTH * WIDTH - BUCKETS
ROWS = 1 << 15
FEATURES = 3
CHUNK = 512
#: Contexts whose chances are worked out at a time, few enough for the processor's cache.
BLOCK = 1024
#: Documents that are split into words at a time, and tokens whose contexts are gathered before they are worked out.
DOCUMENTS = 512
WAITING = 500_000
END = b""


def _bucket(word: bytes) -> int:
    return FREQUENT + zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % BUCKETS


class Symbols(dict):
    """Outcome number of each word; frequent words are given, others found by their last letters."""

    def __init__(self, frequent: dict[bytes, int], limit: int = 200_000):
        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.limit:
            self.clear()
            self.update(self.frequent)
        self[word] = found = _bucket(word)
        return found


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]  # on bytes: A-Z only, ASCII white space only


def _contexts(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The two outcomes before each token and its own class as one number; no context reaches across documents."""
    size = WIDTH * WIDTH
    one, two = np.full(len(symbols), size), np.full(len(symbols), size)
    one[1:], two[2:] = symbols[:-1], symbols[:-2]
    one[starts] = two[starts] = size
    after = starts[starts + 1 < len(symbols)] + 1
    two[after] = size
    return (one * (size + 1) + two) * WIDTH + symbols // WIDTH


def _rows(contexts: np.ndarray, step: int) -> np.ndarray:
    """Hashed feature rows of each context; the class step does not look at the class."""
    size = WIDTH * WIDTH
    pairs = contexts // WIDTH
    one = pairs // (size + 1)
    keys = np.stack([one, pairs - one * (size + 1) + 7919 * size, pairs + (1 << 40)]).view(np.uint64)
    if step:
        keys *= np.uint64(WIDTH)
        keys += (contexts - pairs * WIDTH + (1 << 56)).view(np.uint64)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys >>= np.uint64(49)  # ROWS is 2 ** 15
    return keys.view(np.int64)


def _steps(symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For the class and the member step: the step, feature rows and outcomes."""
    contexts = _contexts(symbols, starts)
    yield 0, _rows(contexts, 0), symbols // WIDTH
    yield 1, _rows(contexts, 1), symbols % WIDTH


def _log_weights(model: dict, step: int, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithm of each outcome's chance, up to a constant for each token."""
    weights = model["weights"][step]
    out = (model["class"] if step == 0 else model["member"][symbols // WIDTH]) + weights[rows[0]]
    for r in rows[1:]:
        out += weights[r]
    return out


def _distinct(ordered: np.ndarray, step: int) -> np.ndarray:
    """Where each context that differs in this step begins in a sorted list of contexts."""
    return np.flatnonzero(np.diff(ordered if step else ordered // WIDTH, prepend=-1))


def _odds(model: dict) -> dict:
    """The model's weights as factors, so that chances are products; these neither overflow nor vanish."""
    return {name: np.exp(model[name]) for name in ("class", "member", "weights")}


def _chances(odds: dict, step: int, contexts: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Block by block: its place, feature rows, each outcome's chance times a constant, and the sum of these."""
    weights, ones = odds["weights"][step], np.ones(WIDTH, dtype=np.float32)
    for lo in range(0, len(contexts), BLOCK):
        part = slice(lo, lo + BLOCK)
        rows = _rows(contexts[part], step)
        table = weights.take(rows[0], axis=0)
        table *= odds["member"].take(contexts[part] % WIDTH, axis=0) if step else odds["class"]
        for r in rows[1:]:
            table *= weights.take(r, axis=0)
        yield part, rows, table, table @ ones


def _add_expected(total: np.ndarray, odds: dict, contexts: list[np.ndarray]) -> None:
    """Add to ``total`` (step, feature row, outcome) what the model expects after ``contexts``, working out each once.

    Empties the list.
    """
    ordered = np.concatenate(contexts)
    contexts.clear()
    ordered.sort()
    half = WIDTH // 2  # complex numbers add up two outcomes at a time
    places = np.arange(half)
    for step in (0, 1):
        table = total[step].view(complex).reshape(-1)
        first = _distinct(ordered, step)
        times = np.diff(first, append=len(ordered)).astype(np.float32)
        for part, rows, chance, whole in _chances(odds, step, ordered[first]):
            chance *= (times[part] / whole)[:, None]
            pairs = chance.astype(float).view(complex).ravel()
            for r in rows:
                np.add.at(table, (r[:, None] * half + places).ravel(), pairs)


def _log_scores(model: dict, odds: dict, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Logarithm of each token's chance; what its outcomes add up to is worked out once for a context."""
    contexts = _contexts(symbols, starts)
    order = np.argsort(contexts)
    ordered = contexts[order]
    logs = model["class"][symbols // WIDTH].astype(float) + model["member"][symbols // WIDTH, symbols % WIDTH]
    for step, rows, outcome in _steps(symbols, starts):
        for r in rows:
            logs += model["weights"][step][r, outcome]
        first = _distinct(ordered, step)
        sums = np.concatenate([np.log(whole) for *_, whole in _chances(odds, step, ordered[first])])
        logs[order] -= np.repeat(sums, np.diff(first, append=len(ordered)))
    return logs


def _batches(frames: Iterator[pa.RecordBatch], symbols: Symbols) -> Iterator[tuple[pa.RecordBatch, list, np.ndarray, np.ndarray]]:
    """Small groups of documents as tokens, outcome numbers and document starts; only one group is held as words."""
    for frame in frames:
        for lo in range(0, frame.num_rows, DOCUMENTS):
            part = frame.slice(lo, DOCUMENTS)
            docs = [_tokens(t) for t in part["text"].to_pylist()]
            ids = np.fromiter(map(symbols.__getitem__, chain.from_iterable(docs)), dtype=np.int64)
            yield part, docs, ids, np.cumsum([0, *map(len, docs)])[:-1]


def _summed(training: DataFrame, tables_of: Callable[[Iterator[pa.RecordBatch]], np.ndarray], n: int) -> np.ndarray:
    """Sum of the ``n`` tables (feature row, outcome) that ``tables_of`` makes of each task's documents."""
    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() // 16
        for chunk, cells in enumerate(tables_of(frames).reshape(-1, CHUNK * WIDTH)):
            if cells.any():
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "part": [part], "counts": [cells.astype(np.float32).tobytes()]},
                                                 schema=pa.schema({"chunk": pa.int32(), "part": pa.int32(), "counts": pa.binary()}))

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b, dtype=np.float32) for b in frame["counts"])
        return pd.DataFrame({"chunk": frame["chunk"].iloc[:1], "part": 0, "counts": [total.tobytes()]})

    kind = "chunk int, part int, counts binary"
    # one set of tables for each core, however many files there are; summed in two steps, so no task holds them all
    tasks = training.select("text").coalesce(training.sparkSession.sparkContext.defaultParallelism)
    summed = tasks.mapInArrow(count, kind).groupBy("chunk", "part").applyInPandas(add, kind) \
        .groupBy("chunk").applyInPandas(add, kind)
    out = np.zeros((n * ROWS // CHUNK, CHUNK * WIDTH), dtype=np.float32)
    for r in summed.toLocalIterator():  # as large as the weight table, whatever the corpus
        out[r.chunk] = np.frombuffer(r.counts, dtype=np.float32)
    return out.reshape(n, ROWS, WIDTH)


def _first_counts(training: DataFrame, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Counts per step, feature row and outcome, as they occurred and as expected without any features.

    Without features all tokens of a class have the same chances, so these need only be counted.
    """
    frequent = model["frequent"]

    def tables(frames: Iterator[pa.RecordBatch]) -> np.ndarray:
        total, cells, waiting = np.zeros((3, ROWS * WIDTH)), ([], [], []), 0

        def settle() -> None:
            for table, found in zip(total, cells):
                if found:
                    table += np.bincount(np.concatenate(found), minlength=ROWS * WIDTH)
                    found.clear()

        for _, _, ids, starts in _batches(frames, Symbols(frequent)):
            for step, rows, outcome in _steps(ids, starts):
                cells[step].append((rows * WIDTH + outcome).ravel())
            cells[2].append((rows * WIDTH + ids // WIDTH).ravel())  # the member step's rows by class
            waiting += len(ids)
            if waiting > 300_000:
                settle()
                waiting = 0
        settle()
        return total

    of_class, of_member, classes = _summed(training, tables, 3)
    return np.stack([of_class, of_member]), np.stack([
        of_class.sum(axis=1, keepdims=True) * np.exp(model["class"]), classes @ np.exp(model["member"])])


def _counts(training: DataFrame, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Counts per step, feature row and outcome, as they occurred (kept from the first pass) and as the model expects them."""
    shared = training.sparkSession.sparkContext.broadcast({k: v for k, v in model.items() if k != "seen"})  # of fixed size

    def tables(frames: Iterator[pa.RecordBatch]) -> np.ndarray:
        m = shared.value
        odds, total = _odds(m), np.zeros((2, ROWS, WIDTH))
        held, waiting = [], 0
        for _, _, ids, starts in _batches(frames, Symbols(m["frequent"])):
            held.append(_contexts(ids, starts))
            waiting += len(ids)
            if waiting > WAITING:
                _add_expected(total, odds, held)
                waiting = 0
        if held:
            _add_expected(total, odds, held)
        return total

    expected = _summed(training, tables, 2)
    shared.unpersist()
    return model["seen"], expected


def word_counts(training: DataFrame) -> DataFrame:
    """How often each word, and the end of a text as the empty word, occurs: ``word``, ``n``."""
    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for lo in range(0, frame.num_rows, 2_000):
                found = Counter(chain.from_iterable(map(_tokens, frame["text"].slice(lo, 2_000).to_pylist())))
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())},
                                                 schema=pa.schema({"word": pa.binary(), "n": pa.int64()}))

    return training.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(training: DataFrame, counts: DataFrame, refinements: int = 1, damping: float = 50.0) -> dict:
    """Fit the model to ``training`` (``text``); ``counts`` are its stored word counts.

    Every update reads all documents. ``damping`` is the number of imagined occurrences that hold rare features near the prior.
    """
    top = counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT - 1).collect()
    # neighbours in frequency share a class
    frequent = {END: 0} | {bytes(r.word): i + 1 for i, r in enumerate(top)}

    @F.pandas_udf("int")
    def symbol(words: pd.Series) -> pd.Series:
        return words.map(lambda w: frequent.get(bytes(w), _bucket(bytes(w)))).astype("int32")

    mass = np.zeros(WIDTH * WIDTH)
    kinds = np.zeros(WIDTH * WIDTH)
    for r in counts.withColumn("symbol", symbol("word")).groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[r.symbol], kinds[r.symbol] = r.n, r.v
    grid = (mass + 0.5).reshape(WIDTH, WIDTH)
    model = {"frequent": frequent, "mass": mass, "kinds": kinds,
             "class": np.log(grid.sum(axis=1) / grid.sum()).astype(np.float32),
             "member": np.log(grid / grid.sum(axis=1, keepdims=True)).astype(np.float32),
             "weights": np.zeros((2, ROWS, WIDTH), dtype=np.float32)}
    for update in range(1 + refinements):
        seen, expected = _counts(training, model) if update else _first_counts(training, model)
        model["seen"] = seen
        hold = damping * (expected + 1e-3) / (expected + 1e-3).sum(axis=2, keepdims=True)
        moved = model["weights"] + np.log((seen + hold) / (expected + hold)) / FEATURES
        model["weights"] = np.clip(moved, -20, 20).astype(np.float32)  # three of them never overflow
    del model["seen"]
    return model


def score_texts(docs: DataFrame, counts: DataFrame, model: dict) -> DataFrame:
    """Score every document (``at`` unique, ``text``): ``at``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``base_score`` is the log10 probability under word frequencies alone, ``score`` under the model. Null
    texts count as empty and consist of their end. Words outside the frequent ones meet their counts in a
    join, summed per document and word before it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kind = pa.schema({"at": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "known": pa.float64(),
                      "words": pa.list_(pa.binary()), "times": pa.list_(pa.int32())})

    def score(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        odds = _odds(m)
        for part, docs_, ids, starts in _batches(frames, Symbols(m["frequent"])):
            logs = _log_scores(m, odds, ids, starts)
            own = ids < FREQUENT
            # a frequent number that no word took belongs to no text; the rest is told apart in its bucket
            known = np.where(own, np.log10(m["mass"][ids] + 1), 0.0)
            inside = np.where(own, 0.0, -np.log10(m["mass"][ids] + m["kinds"][ids] + 1))
            rare = [Counter(w for w in d if w not in m["frequent"]) for d in docs_]
            yield pa.RecordBatch.from_pydict({
                "at": part["at"], "n_tokens": [len(d) for d in docs_],
                "n_known": np.add.reduceat((own & (m["mass"][ids] > 0)).astype(np.int64), starts),
                "logs": np.add.reduceat(logs / np.log(10) + inside, starts), "known": np.add.reduceat(known, starts),
                "words": [list(c) for c in rare], "times": [list(c.values()) for c in rare]}, schema=kind)

    scored = cut_lineage(docs.select("at", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "at long, n_tokens long, n_known long, logs double, known double, words array<binary>, times array<int>"))
    rare = scored.select("at", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "at", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    met = rare.join(counts, "word").groupBy(F.col("at").alias("of")).agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    total, kinds = float(model["mass"].sum()), float(model["kinds"].sum())
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(met, F.col("at") == F.col("of"), "left").select(
        "at", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("known") + gain - F.col("n_tokens") * F.log10(F.lit(total + kinds + 1))).alias("base_score"),
        (F.col("logs") + gain).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        F.col("doc_id").alias("at"), F.col("text").cast("binary").alias("text"))
    aside = held_out(F.col("at"), 7, 2)
    training = docs.where(~aside)
    counts = cut_lineage(word_counts(training))
    return score_texts(docs, counts, train(training, counts)).select(
        F.col("at").alias("doc_id"), aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
