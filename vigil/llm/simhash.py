"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits also have similar numbers of set bits in each 3-bit segment:
the Manhattan distance of these counts never exceeds the number of differing bits. A grid over the
counts therefore finds every fingerprint that may have a neighbour, and only those are compared bit by
bit. Neither step forms pairs: fingerprints meet in grid cells and in common one-bit variants, of which
each has a fixed number, so a group of thousands of copies costs no more per document than a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.links import components
from vigil.session import cut_lineage

SEED = 42
#: One more set bit in each segment's count.
SEGMENT_STEPS = [1 << 3 * i for i in range(21)]


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """64-bit SimHash over all word shingles of a UTF-8 text, as a signed number; 0 without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    count = np.zeros(64, dtype=np.int64)
    for lo in range(0, n, 100_000):
        runs = [words[lo + k : min(lo + 100_000, n) + k] for k in range(words_per_shingle)] if len(words) >= words_per_shingle else [words]
        joined = map(b" ".join, zip(*runs)) if len(words) >= words_per_shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], dtype="<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > n, bitorder="little").view("<i8")[0])


def _segment_counts(bits: Column) -> Column:
    """Set bits of each of 21 three-bit segments, side by side in one number; the highest bit is left out."""
    firsts = F.lit(sum(SEGMENT_STEPS))
    return sum((F.shiftrightunsigned(bits, k).bitwiseAND(firsts) for k in (1, 2)), bits.bitwiseAND(firsts))


def _grid_cells(bits: str) -> Column:
    """The cell of a fingerprint's counts and all cells one step away.

    Two points within Manhattan distance 2 always share such a cell.
    """
    counts = _segment_counts(F.col(bits))
    up = [counts + F.lit(s).cast("long") for s in SEGMENT_STEPS]
    down = [F.when(counts.bitwiseAND(F.lit(7 * s).cast("long")) != 0, counts - F.lit(s).cast("long")) for s in SEGMENT_STEPS]
    return F.explode(F.array_compact(F.array(counts, *up, *down)))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Component (smallest fingerprint) of every fingerprint that differs from another in 1 or 2 bits.

    ``prints`` has distinct non-null ``bits`` and is read twice. Returns ``node`` and ``component``;
    fingerprints without a neighbour are left out.
    """
    cells = prints.select("bits", _grid_cells("bits").alias("cell"))
    # stored, so that Spark knows its size when it chooses the join: few shared cells spare a second shuffle of all cells
    shared = cut_lineage(cells.groupBy("cell").agg(F.min("bits").alias("low"), F.max("bits").alias("high"))
                         .where("low <> high").select("cell"))
    near = cut_lineage(cells.join(shared, "cell", "left_semi").select("bits").distinct())
    flips = F.array(F.lit(0).cast("long"), *[F.lit(np.uint64(1 << i).astype(np.int64).item()) for i in range(64)])
    variants = near.select("bits", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f))).alias("variant"))
    # at most 65 fingerprints lie one bit or less from a variant, and all of them are within two bits of each other
    met = variants.groupBy("variant").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)
    edges = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()
    return components(edges)


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link when their fingerprints differ in at most 2 bits; ``component_id`` is the smallest
    ``doc_id`` reachable over links. Null, empty and blank texts have fingerprint 0 and link like
    others. A document with a null id takes part and gets its component's smallest id, null if there
    is none. Repeated rows are kept.
    """
    @F.pandas_udf("long")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, words_per_shingle) for t in batch], dtype="int64")

    marked = cut_lineage(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), bits(F.col(f"`{text}`").cast("binary")).alias("bits")))
    prints = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    linked = linked_fingerprints(prints)
    grouped = prints.join(linked, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_bits = grouped.join(smallest, "component").select(F.col("bits").alias("of"), "component_id")
    return marked.join(of_bits, F.col("bits") == F.col("of")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
