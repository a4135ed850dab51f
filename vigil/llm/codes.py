"""Short codes for vectors: every vector part is named by the nearest entry of a learnt codebook.

All arithmetic is on integers, so any partitioning gives the same codes. Finding the nearest entry uses
fixed pivots: the distances of all parts to them are computed once. In each round the entries' own
distances to the pivots then bound, by the triangle inequality, how near an entry can be to a part.
Entries are tried in the order of these bounds until no other can be as near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import cut_lineage


def _rows(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), *shape)


def _far(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point to every pivot."""
    return np.sqrt(((points[:, None, :] - pivots) ** 2).sum(axis=2).astype(float))


def spread_pivots(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct entries: the first, then always the one farthest from those chosen."""
    chosen = [0]
    far = _far(entries, entries[:1])[:, 0]
    while len(chosen) < n and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, _far(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entry(points: np.ndarray, far: np.ndarray, entries: np.ndarray, pivots: np.ndarray,
                  step: int = 8) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of every point (ties to the lower index), its squared distance, and how many were measured.

    ``far`` holds the points' distances to ``pivots``; ``step`` entries are measured at a time.
    """
    beside = _far(entries, pivots)
    bound = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(far[:, p, None] - beside[:, p]), out=bound)
    bound -= 1e-9 * (far.max(initial=0) + beside.max())  # rounding never hides an entry
    order = np.argsort(bound, axis=1, kind="stable")
    bound = np.take_along_axis(np.maximum(bound, 0) ** 2, order, axis=1)
    index = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    measured = 0
    open_ = np.arange(len(points))
    for at in range(0, len(entries), step):
        open_ = open_[bound[open_, at] <= best[open_]]
        if not len(open_):
            break
        tried = order[open_, at : at + step]
        apart = ((points[open_, None, :] - entries[tried]) ** 2).sum(axis=2)
        measured += apart.size
        least = apart.min(axis=1)
        first = np.where(apart == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[open_]) | ((least == best[open_]) & (first < index[open_]))
        best[open_[better]], index[open_[better]] = least[better], first[better]
    return index, best, measured


def encode(vectors: DataFrame, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4,
           n_pivots: int = 8, batch: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors and the codebook of each part position.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A component x counts as floor(``scale`` * x). The
    codebooks start as the parts of the ``entries`` smallest ids and are refined ``rounds`` times: each entry
    moves to the floored mean of the parts nearest to it. Returned rows hold ``vec_id``, ``label``, ``code``
    (an index per part) and ``error`` (squared distances summed over the parts).

    Null vectors and those with null or non-finite components are left out, as are vectors that do not have
    the length of the smallest id's or do not divide into ``parts``. Repeated rows count each time. Components
    too large for exact 64-bit distances count as the largest that are not. No vector gives no rows and no codebooks.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v")).where(
        finite & (F.size("v") > 0) & (F.size("v") % parts == 0))
    first = usable.orderBy("vec_id", "v").limit(entries).collect()
    schema = "vec_id long, label {}, code array<int>, error long".format(vectors.schema["label"].dataType.simpleString())
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    length = len(first[0].v)
    width = length // parts
    most = int((2**62 / width) ** 0.5) // 2

    def whole(v: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(v * scale), -most, most).astype(np.int64).reshape(len(v), parts, width)

    start = whole(np.array([r.v for r in first if len(r.v) == length]))
    books = [start[:, p] for p in range(parts)]
    pivots = [spread_pivots(b, n_pivots) for b in books]
    seen = [len(p) for p in pivots]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(i, batch) for b in batches for i in range(0, b.num_rows, batch)):
            cells = whole(_rows(b["v"], length))
            far = np.hstack([_far(cells[:, p], pivots[p]) for p in range(parts)])
            fixed = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.size // len(x)).cast(pa.list_(kind))
                     for x, kind in ((cells, pa.int64()), (far, pa.float64()))]
            yield pa.RecordBatch.from_arrays([b["vec_id"], b["label"], *fixed], ["vec_id", "label", "cells", "far"])

    kept = usable.where(F.size("v") == length)
    label = kept.schema["label"].dataType.simpleString()
    ready = cut_lineage(kept.mapInArrow(
        prepare, f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, label {label}, cells array<long>, far array<double>"))

    def assigned(b: pa.RecordBatch, books: list[np.ndarray]):
        cells, far = _rows(b["cells"], parts, width), np.split(_rows(b["far"], sum(seen)), np.cumsum(seen)[:-1], axis=1)
        for p in range(parts):
            yield cells[:, p], *nearest_entry(cells[:, p], far[p], books[p], pivots[p])[:2]

    for _ in range(rounds):
        def gather(batches: Iterator[pa.RecordBatch], books=tuple(books)) -> Iterator[pa.RecordBatch]:
            """A task's number and sum of parts for every entry."""
            n, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
            for b in (b.slice(i, batch) for b in batches for i in range(0, b.num_rows, batch)):
                for p, (cells, index, _) in enumerate(assigned(b, books)):
                    n[p] += np.bincount(index, minlength=entries)
                    np.add.at(sums[p], index, cells)
            p, e = np.nonzero(n)
            yield pa.RecordBatch.from_pydict({"part": p, "entry": e, "n": n[p, e], "sums": list(sums[p, e])})

        totals = ready.select("cells", "far").mapInArrow(gather, "part long, entry long, n long, sums array<long>") \
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[
                F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]).alias("sums"))
        books = [b.copy() for b in books]
        for row in totals.collect():  # a row per entry
            books[row.part][row.entry] = [int(s) // row.n for s in row.sums]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(i, batch) for b in batches for i in range(0, b.num_rows, batch)):
            _, index, apart = zip(*assigned(b, books))
            yield pa.RecordBatch.from_pydict({"vec_id": b["vec_id"], "label": b["label"], "error": sum(apart),
                                              "code": list(np.stack(index, axis=1).astype(np.int32))}).select(
                ["vec_id", "label", "code", "error"])

    return ready.mapInArrow(name, schema), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for every embedding, with its error, that of its label and the codebooks' checksum."""
    codes, books = encode(spark.read.parquet(f"{root}/embeddings.parquet"))
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    codes = cut_lineage(codes)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.concat_ws("", F.transform("code", lambda i: F.lpad(F.hex(i), 2, "0")))).alias("code"), "error",
        "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
