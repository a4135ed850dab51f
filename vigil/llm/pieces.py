"""SentencePiece models run by the tokenizers library.

The model file is read as the protobuf message it is, and its parts are rebuilt: character
normalisation, the mark for white space, piece scores or merge order, and byte fallback. Every text is
also encoded by the original library, and the result says whether both agree.
"""

from __future__ import annotations

import os
import struct
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
ENCODED = "doc_id long, ids binary, n_tokens long, parity boolean, round_trip boolean"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a model file says: pieces as (text, score, kind), and how texts are prepared."""

    pieces: list[tuple[str, float, int]]
    unigram: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze: bool

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as f:
            parts = list(_fields(f.read()))
        pieces = []
        for _, raw in (p for p in parts if p[0] == 1):
            piece = dict(_fields(raw))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        trainer, normalizer = (dict(_fields(next((v for k, v in parts if k == n), b""))) for n in (2, 3))
        return cls(pieces, trainer.get(3, 1) == 1, normalizer.get(2, b""), bool(normalizer.get(3, 1)),
                   bool(normalizer.get(4, 1)))

    def tokenizer(self):
        """The same model in the tokenizers library."""
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

        vocab = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        fallback = any(p[2] == BYTE for p in self.pieces)
        if self.unigram:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unk_id=unknown, byte_fallback=fallback)
        else:
            merges = [(-score, vocab[p[:i]], vocab[p[i:]], p[:i], p[i:]) for p, score, kind in self.pieces
                      if kind in (NORMAL, USER) for i in range(1, len(p)) if p[:i] in vocab and p[i:] in vocab]
            model = models.BPE(vocab, [m[3:] for m in sorted(merges)], unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] if self.dummy_prefix else []
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if not any(SPACE in p.lstrip(SPACE) for p, _, _ in self.pieces):
            # no piece continues into the next word, so words can be encoded one by one
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
        strip = [decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []
        out.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        return out


class Rebuilt:
    """The rebuilt tokenizer, which encodes and decodes a word once where words do not touch each other.

    That is so if no piece continues into the next word and texts are taken as they are. Texts in which
    more than one space or a mark of white space stands between words are encoded whole. The store of
    words is emptied at ``limit`` entries.
    """

    def __init__(self, model: PieceModel, limit: int = 800_000):
        self.tokenizer, self.limit = model.tokenizer(), limit
        self.apart = bool(self.tokenizer.pre_tokenizer and model.dummy_prefix and not model.charsmap and not model.squeeze)
        self.opens = np.array([p.startswith(SPACE) for p, _, _ in model.pieces])
        self.ids: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}  # what a word becomes that does not decode to itself

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids if t else [] for t, e in zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))]

    def learn(self, words: set[str]) -> None:
        if len(self.ids) + len(words) > self.limit:
            self.ids, self.changed = {}, {}
        new = [w for w in words if w not in self.ids]
        for lo in range(0, len(new), 500):
            self._add(new[lo : lo + 500])

    def _add(self, words: list[str]) -> None:
        """Encode and decode words in one go, parted where a word opens, or one by one if that does not part them."""
        whole = self._encode([" ".join(words)])[0]
        starts = np.flatnonzero(self.opens[whole]).tolist()
        packed = _packed(whole)
        found = [packed[4 * i : 4 * j] for i, j in zip(starts, [*starts[1:], len(whole)])]
        back = self.decode([whole])[0].split(" ")
        if not len(found) == len(back) == len(words):
            ids = self._encode(words)
            found, back = [_packed(i) for i in ids], self.decode(ids)
        self.ids.update(zip(words, found))
        self.changed.update((w, d) for w, d in zip(words, back) if w != d)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def both_ways(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids of every text, and what they decode to."""
        words = [t.split(" ") if self.apart and SPACE not in t else [""] for t in texts]
        whole = [i for i, w in enumerate(words) if "" in w]
        for i in whole:
            words[i] = []
        self.learn({w for part in words for w in part})
        out = [(b"".join([self.ids[w] for w in part]),
                text if not self.changed or self.changed.keys().isdisjoint(part) else " ".join([self.changed.get(w, w) for w in part]))
               for text, part in zip(texts, words)]
        found = self._encode([texts[i] for i in whole])
        for i, ids, back in zip(whole, found, self.decode(found)):
            out[i] = _packed(ids), back
        return out


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


_LOADED: dict[str, tuple] = {}


def _both(path: str) -> tuple:
    """The rebuilt tokenizer and the original one, kept by the worker from task to task."""
    if path not in _LOADED:
        import sentencepiece

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        _LOADED[path] = Rebuilt(PieceModel.read(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    return _LOADED[path]


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Piece ids of every whole text, as little-endian unsigned 32-bit numbers.

    ``parity`` says whether the original library gives the same ids; where it does not, ``ids`` holds the
    original's. ``round_trip`` says whether decoding gives back what the original library decodes. A null
    text counts as empty and has no ids. The original encodes and decodes every text whole.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebuilt, original = _both(model)
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                part = batch.slice(lo, 64)
                texts = [t or "" for t in part.column(1).to_pylist()]
                theirs = original.encode(texts, num_threads=1)
                known, packed = original.decode(theirs), [_packed(t) for t in theirs]
                ours = rebuilt.both_ways(texts)
                same = [a == b for (a, _), b in zip(ours, packed)]
                back = [text if same_ids else rebuilt.decode([ids])[0] for (_, text), same_ids, ids in zip(ours, same, theirs)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(packed, pa.binary()), pa.array([len(t) for t in theirs], pa.int64()),
                    pa.array(same), pa.array([a == b for a, b in zip(back, known)])],
                    names=["doc_id", "ids", "n_tokens", "parity", "round_trip"])

    return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")) \
        .mapInArrow(encode, ENCODED)


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether both libraries agree on them."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), path).select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "parity", "round_trip")
