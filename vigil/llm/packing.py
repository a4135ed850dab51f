"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for a packing, and there are no more lengths than
tokens in a sequence. So the plan is made on that histogram, whatever the size of the corpus, as runs
of equal pieces laid into equal gaps. Pieces then take the planned places by their rank within their
length, and ranks are counted in bounded groups.
"""

from __future__ import annotations

import bisect
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import cut_lineage

SEQUENCE = 4096
END_ID = 1
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordIds(dict):
    """Token ids of white-space separated chunks as little-endian bytes, each encoded once per worker.

    The tokenizer never joins characters across white space, nor a letter or digit with a following
    mark, so a text's ids are those of its chunks, and a chunk's those of its word and closing marks.
    The store of chunks is emptied at ``limit`` entries, that of words, which cost more to encode, at
    ``word_limit``.
    """

    MARKS = ".,!?;:*#%&$|"

    def __init__(self, path: str, limit: int = 200_000, word_limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.parts = Tokenizer.from_file(path), {"": b""}
        self.limit, self.word_limit = limit, word_limit
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def _split(self, chunk: bytes) -> tuple[str, str]:
        whole = chunk.decode()
        word = whole.rstrip(self.MARKS)
        if not word or not word[-1].isalnum():
            return whole, ""
        return (word.lower() if word.isascii() and word.isalnum() else word), whole[len(word):]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters only, encoded in one go and parted at the ids that end a word."""
        whole = self._encode([" ".join(words)])[0]
        cuts = [0, *(4 * (np.flatnonzero(self.ends[np.frombuffer(whole, dtype="<u4")]) + 1)).tolist()]
        if len(cuts) != len(words) + 1:  # the tokenizer marks no word ends, or parts a word
            return self._encode(words)
        return [whole[a:b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, chunks: set[bytes]) -> None:
        if len(self) + len(chunks) > self.limit:
            self.clear()
        split = {c: self._split(c) for c in chunks if c not in self}
        new = list({p for pair in split.values() for p in pair if p not in self.parts})
        if len(self.parts) + len(new) > self.word_limit:
            self.parts = {"": b""}
            new = list({p for pair in split.values() for p in pair if p})
        letters = [p for p in new if p.isalpha()]
        for words, encode, size in ((letters, self._encode_letters, 100),
                                    ([p for p in new if not p.isalpha()], self._encode, 2_000)):
            for i in range(0, len(words), size):
                self.parts.update(zip(words[i : i + size], encode(words[i : i + size])))
        for c, (word, marks) in split.items():
            self[c] = self.parts[word] + self.parts[marks]


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """This worker's ids of a tokenizer file, kept from task to task."""
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, closed by ``end_id`` and cut into pieces of ``sequence`` ids at most.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids before it), ``length`` and ``ids`` as
    little-endian unsigned 32-bit numbers. A null or blank text gives one piece that holds ``end_id``.
    ``tokenizer`` is the path of a tokenizers file that splits at white space.
    """
    closing = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                chunks = [(t or b"").split() for t in part.column(1).to_pylist()]
                ids_of.learn({c for doc in chunks for c in doc if c not in ids_of})
                rows = []
                for key, doc in zip(part.column(0).to_pylist(), chunks):
                    try:
                        whole = b"".join(map(ids_of.__getitem__, doc)) + closing
                    except KeyError:  # the store was emptied for this part's new chunks
                        ids_of.learn(set(doc))
                        whole = b"".join(map(ids_of.__getitem__, doc)) + closing
                    rows += [(key, i, at // 4, len(cut) // 4, cut) for i, at in
                             enumerate(range(0, len(whole), 4 * sequence)) for cut in [whole[at : at + 4 * sequence]]]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                              pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    narrow = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    return narrow.mapInArrow(encode, PIECES)


def plan_places(counts: dict[int, int], sequence: int = SEQUENCE) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows (length, first rank, first sequence, pieces per sequence, offset of the first): from
    that rank on, pieces of that length lie side by side, so many to a sequence, at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences (first, number)
    free: list[int] = []
    runs, opened = [], 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in gaps:
                bisect.insort(free, room)
            gaps[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            i = bisect.bisect_left(free, length)
            if i < len(free):  # the tightest gap that takes the piece
                room = free[i]
                first, number = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room]
                    free.pop(i)
            else:
                room, first, number = sequence, opened, -(-left // (sequence // length))
                opened += number
            each = room // length
            full = min(number, left // each)
            rest = min(left - full * each, each - 1) if full < number else 0
            runs.append((length, rank, first, each, sequence - room))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), number - full - bool(rest))
            left, rank = left - full * each - rest, rank + full * each + rest
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group_rows: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences hold ``sequence`` tokens at most and are filled gapless from offset 0. ``pieces`` is read
    twice, so pass a stored table; lengths must lie between 1 and ``sequence``. Ranks within a length
    are counted in groups of about ``group_rows`` pieces, so a length that many pieces share is spread
    over many tasks. Repeated rows each get a place.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``sequence`` rows
    if counts and not 1 <= min(counts) <= max(counts) <= sequence:
        raise ValueError(f"piece lengths must lie between 1 and {sequence}")
    spark = pieces.sparkSession
    plan = plan_places(counts, sequence)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = spark.sparkContext.broadcast(plan)

    groups = F.ceil(F.col("count") / group_rows)
    mixed = F.xxhash64("doc_id", "piece")
    lengths = pieces.groupBy("length").count().select(F.col("length").alias("of"), groups.alias("groups"))
    own = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    packed = pieces.select(F.struct(*own).alias("row"), "doc_id", "piece", "length")
    grouped = packed.join(F.broadcast(lengths), F.col("length") == F.col("of")).withColumn(
        "group", F.pmod(mixed, F.col("groups"))).drop("of", "groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "group").count().select(
        F.col("length").alias("of"), F.col("group").alias("part"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("rank", F.row_number().over(inside)).join(
        F.broadcast(starts),  # a row for every length and every group_rows pieces
        (F.col("length") == F.col("of")) & (F.col("group") == F.col("part")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, n, r = shared.value, length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted((runs[:, 0] << 45) + runs[:, 1], (n << 45) + r, side="right") - 1]
        past = r - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + past // run[:, 3], "offset": run[:, 4] + past % run[:, 3] * n})

    return (ranked.withColumn("place", place("length", F.col("rank") - 1 + F.col("before")))
            .select("row.*", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document, with the checksum of its token ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    pieces = tokenized_pieces(docs, path)
    return pack(cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
