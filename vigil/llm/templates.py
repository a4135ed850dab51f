"""Lines that recur across documents, found as templates in the way log lines are grouped.

A line goes down a tree of fixed depth: by its number of tokens, then by its leading tokens. Tokens with
digits and addresses are variable fields and count as equal from the start. Below a leaf, the other places
are cut into fields, and a template is a line with one field left open, or with none. Lines of one template
therefore agree in most places, and a hash finds them: no line is compared with another, so a leaf may hold
any number of lines. A template found in several documents is boilerplate: it stays in the first of them and
goes from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import cut_lineage

#: A token with a digit or an at sign: a number, date, code or address.
VARIABLE = re.compile(rb"[0-9@]")
ANY = 0
#: Tokens parsed before their templates are handed on; a longer document is still parsed whole.
BATCH_TOKENS = 200_000


class Codes(dict):
    """64-bit hash of each token, ``ANY`` for variable ones, worked out once; emptied at ``limit``."""

    def __init__(self, limit: int = 50_000):
        self.limit = limit

    def __missing__(self, token: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[token] = code = ANY if VARIABLE.search(token) else xxhash.xxh64_intdigest(token)
        return code


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers, so that sums of them serve as hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def line_templates(tokens: np.ndarray, sizes: np.ndarray, depth: int, alike: float,
                   least_fixed: int) -> tuple[np.ndarray, np.ndarray]:
    """Templates of lines given as token hashes end to end and a number of tokens each.

    Returns the line's index and the 64-bit template, first those without an open field. Fields are as
    wide as leaves a share ``alike`` of the line's places, and start after the ``depth`` leading tokens.
    A field stays closed where fewer than ``least_fixed`` fixed tokens would be left.
    """
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(tokens)) - np.repeat(starts, sizes)
    # running sums over all lines: the difference of two is the hash of the places between them
    placed = _mixed(tokens ^ _mixed(place.astype(np.uint64) + np.uint64(1)))
    hashes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed, dtype=np.uint64)])
    fixed = np.concatenate([[0], np.cumsum(tokens != ANY)])
    whole = hashes[starts + sizes] - hashes[starts] + _mixed(sizes.astype(np.uint64))
    width = np.floor((1 - alike) * sizes + 1e-9).astype(np.int64)
    fields = np.where(width > 0, -(-np.maximum(sizes - depth, 0) // np.maximum(width, 1)), 0)
    line = np.repeat(np.arange(len(sizes)), fields)
    field = np.arange(len(line)) - np.repeat(np.cumsum(fields) - fields, fields)
    lo = starts[line] + depth + field * width[line]
    hi = np.minimum(lo + width[line], starts[line] + sizes[line])
    left = fixed[(starts + sizes)[line]] - fixed[starts[line]] - fixed[hi] + fixed[lo]
    opened = _mixed(whole[line] - (hashes[hi] - hashes[lo]) + _mixed(field.astype(np.uint64) + np.uint64(1 << 32)))
    told = left >= least_fixed
    return np.concatenate([np.arange(len(sizes)), line[told]]), np.concatenate([whole, opened[told]])


def _templates(docs: DataFrame, depth: int, least_tokens: int, alike: float) -> DataFrame:
    """One row per line and template: document ``at``, line ``pos`` and ``template``.

    Lines too short for a template stand for themselves, with ``short`` set. ``new`` marks the first row of
    a template in its document.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        lines, tokens, shorts = [], [], []

        def rows() -> pa.RecordBatch:
            at, pos, sizes = np.array(lines, dtype=np.int64).reshape(-1, 3).T
            of, template = line_templates(np.array(tokens, dtype=np.uint64), sizes, depth, alike, least_tokens)
            own = np.array([s[:2] for s in shorts], dtype=np.int64).reshape(-1, 2).T
            at, pos = np.concatenate([at[of], own[0]]), np.concatenate([pos[of], own[1]])
            short = np.arange(len(at)) >= len(of)
            template = np.concatenate([template, np.array([s[2] for s in shorts], dtype=np.uint64)])
            new = np.zeros(len(at), dtype=bool)
            new[np.unique(template + _mixed(at.astype(np.uint64)), return_index=True)[1]] = True
            lines.clear(), tokens.clear(), shorts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(pos.astype(np.int32)), pa.array(template.view(np.int64)), pa.array(short), pa.array(new)],
                names=["at", "pos", "template", "short", "new"])

        for batch in batches:
            for at, text in zip(*batch.columns):
                at = at.as_py()
                for pos, raw in enumerate((text.as_py() or b"").split(b"\n")):
                    words = raw.split()  # on bytes: ASCII white space only
                    found = [codes[t] for t in words]
                    if len(found) >= least_tokens and len(found) - found.count(ANY) >= 2:
                        lines.append((at, pos, len(found)))
                        tokens.extend(found)
                    elif words:
                        shorts.append((at, pos, xxhash.xxh64_intdigest(b" ".join(words), 1)))
                if len(tokens) + len(shorts) >= BATCH_TOKENS:
                    yield rows()
        if lines or shorts:
            yield rows()

    return docs.select("at", F.col("text").cast("binary").alias("text")).mapInArrow(
        parse, "at long, pos int, template long, short boolean, new boolean")


def recurring_lines(docs: DataFrame, depth: int = 3, least_tokens: int = 4, alike: float = 0.8,
                    docs_from: int = 2, short_from: int = 20, parts: int = 8) -> DataFrame:
    """Lines to drop: ``at`` of the document and ``positions`` of its lines, from 0.

    ``docs`` has a unique ``at`` and ``text``. A line recurs if ``docs_from`` documents or more hold one of
    its templates and an earlier one is among them. Lines of a template have the same number of tokens and
    the same ``depth`` leading ones, and agree outside one field that leaves a share ``alike`` of the places.
    Lines of fewer than ``least_tokens`` tokens or two fixed ones are never templates; they recur if
    ``short_from`` documents or more hold the very same words, so that chance repeats of a word or two stay.
    The lines of a very common template are dealt to ``parts`` tasks.
    """
    lines = cut_lineage(_templates(docs, depth, least_tokens, alike))
    needed = F.when(F.col("short"), short_from).otherwise(docs_from)
    # steps are stored, so that the disk holds the shuffles of one at a time
    spread = cut_lineage(lines.where("new").groupBy("template", "short").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("holders"))
        .where((F.col("holders") >= needed) & (F.col("holders") > 1)).select("template", "first"))
    # it grows with the corpus, so it is never broadcast
    dealt = spread.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    return (lines.select("at", "pos", "template", F.pmod("at", F.lit(parts)).cast("int").alias("part"))
            .join(dealt, ["template", "part"]).where(F.col("at") > F.col("first"))
            .groupBy("at").agg(F.collect_set("pos").alias("positions")))  # no more than the document's own lines


def drop_recurring_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Remove from every text the lines whose template an earlier document holds already.

    Adds ``n_dropped``, the number of lines removed; a column of that name is replaced. Null texts stay
    null. The earlier document is the one that ``docs`` lists first.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_dropped"]
    # stored, as another reading of the table may number its rows differently
    rows = cut_lineage(docs.select(F.struct(*own).alias("row"), F.monotonically_increasing_id().alias("at")))
    body = F.col(f"row.`{text}`")
    drops = cut_lineage(recurring_lines(rows.select("at", body.alias("text")), **options).withColumnRenamed("at", "of")).hint("merge")
    left = F.filter(F.split(body, "\n"), lambda _, i: ~F.array_contains("positions", i))
    changed = F.when(F.col("positions").isNull(), body).otherwise(F.array_join(left, "\n"))
    return rows.join(drops, F.col("at") == F.col("of"), "left").select(
        *[(changed if c.lower() == text.lower() else F.col(f"row.`{c}`")).alias(c)
          for c in docs.columns if c.lower() != "n_dropped"],
        F.coalesce(F.size("positions"), F.lit(0)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
