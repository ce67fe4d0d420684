"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized in place, cut only where longer than a sequence, and
packed by best-fit decreasing: the longest piece first, each into the fullest
open sequence that still has room.  A segment tree over the remaining
capacities finds that sequence in logarithmic time.  Pieces are dealt out at
random into lots of equal make-up that are packed side by side; a lot leaves
about one sequence unfilled, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import textscan as ts
from sparklake.llm.common import folder, saved
from sparklake.sources.tables import read_table

LENGTH = 2048
END = 0  # the id that ends every document
LOT = 16_384
CACHED_IDS = 3_000_000
# bytes between which a word can be cut: letters and common punctuation
CLASSES = np.array([1 if chr(c).isalpha() and c < 128 else 2 if c < 128 and chr(c) in ".,;:!?" else 0 for c in range(256)], np.int8)
_ENCODERS: dict[int, Encoder] = {}


class Encoder:
    """Token ids of whole texts from those of their distinct words.

    This holds for tokenizers that drop white space, ignore case and part
    letters from punctuation, which the constructor verifies.  A word is also
    cut between an ASCII letter and one of ``.,;:!?``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        whole, *parts = (e.ids for e in self.tokenizer.encode_batch(["Ab.\nCd", "ab", ".", "cd"], add_special_tokens=False))
        if whole != sum(parts, []):
            raise ValueError("the tokenizer joins words, letters and punctuation, or heeds case")
        # how the tokenizer writes Latin letters for its model
        before = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): "".join(x for x, _ in before(c.lower())) for c in map(chr, range(256)) if c.isalpha()}
        self.forget()

    def word_ids(self, words: list[str]) -> list[list[int]]:
        """Words of Latin letters alone go straight to the model, which is
        several times faster; the tokenizer takes the others."""
        model, letters, latin = self.tokenizer.model, self.letters, "\u0100"
        plain = [w.isalpha() and max(w) < latin for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w.translate(letters))] if p else next(others).ids for w, p in zip(words, plain)]

    def forget(self) -> None:
        self.known = np.zeros(0, ts.U64)
        self.slot = np.zeros(0, np.int64)
        self.ids = np.array([END], np.uint32)  # entry 0 ends a document
        self.bounds = np.array([0, 1])

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words by ascending hash, a few thousand at a time, since the
        tokenizer's own results take far more memory than their ids."""
        found: list[list[int]] = []
        for i in range(0, len(words), 4096):
            found += self.word_ids(words[i: i + 4096])
        slot = len(self.bounds) - 1 + np.arange(len(found))
        size = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, size.sum())])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(size)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.slot = np.insert(self.known, at, hashes), np.insert(self.slot, at, slot)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, bounds between texts and hash of all words."""
        start, end, of = ts.words(data, bounds)
        kind = CLASSES[data]
        cut = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
        cut = cut[~np.isin(cut, bounds)]
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
        hashes = ts.word_hashes(data, start, end, lower=True)
        # special tokens are told apart by case
        marked = np.unique(np.searchsorted(start, np.flatnonzero(data == ord("<")), side="right") - 1)
        for i in marked.tolist():
            hashes[i] ^= ts.U64(zlib.crc32(data[start[i]: end[i]]))
        return start, end, np.searchsorted(start, bounds), hashes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and bounds."""
        if len(self.ids) > CACHED_IDS:
            self.forget()
        data, bounds = ts.buffers(column)
        start, end, of, hashes = self.words(data, bounds)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, ts.U64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            self.learn(distinct[new], [data[start[i]: end[i]].tobytes().decode() for i in example[new]])
        entry = self.slot[np.searchsorted(self.known, distinct)][which] if len(distinct) else np.zeros(0, np.int64)
        entry = np.insert(entry, of[1:], 0)
        size = np.diff(self.bounds)[entry]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.bounds[entry] - total[:-1], size) + np.arange(total[-1])
        return self.ids[at], total[np.concatenate([[0], of[1:] + np.arange(1, len(of))])]


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON, by default of the word-level BPE in the folder
    that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_pieces(docs: DataFrame, definition: str, with_ids: bool = False, length: int = LENGTH) -> DataFrame:
    """Every document as pieces of at most ``length`` tokens: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, ``ids``.
    A null text is empty; repeated rows are documents of their own."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    key = zlib.crc32(definition.encode())

    def scan(batches):
        if key not in _ENCODERS:
            _ENCODERS[key] = Encoder(shared.value)
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                ids, bounds = _ENCODERS[key].encode(batch.column("text").slice(a, b - a))
                count = -(-np.diff(bounds) // length)
                doc = np.repeat(np.arange(b - a), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                low = bounds[doc] + piece * length
                high = np.minimum(low + length, bounds[doc + 1])
                out = {
                    "doc_id": batch.column("doc_id").slice(a, b - a).take(pa.array(doc)), "piece": piece.astype(np.int32), "start": piece * length, "length": high - low,
                    "ids_crc32": pa.array([zlib.crc32(ids[x:y].astype("<u4")) for x, y in zip(low.tolist(), high.tolist())], pa.int64())}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(low, bounds[-1]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, columns + (", ids array<int>" if with_ids else ""))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece by best-fit decreasing.

    Leaf ``c`` of the segment tree tells whether an open bin has exactly ``c``
    tokens left; inner nodes tell whether any leaf below them has one.
    """
    size = 1 << capacity.bit_length()
    tree = bytearray(2 * size)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = size + need
        if not tree[node]:
            # up, until the subtree to the right holds an open bin
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node += node > 1
        if node > 1:
            while node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            left = node - size
            bin_ = open_bins[left].pop()
            if not open_bins[left]:
                tree[node] = 0
                while node > 1:
                    node >>= 1
                    tree[node] = tree[2 * node] | tree[2 * node + 1]
        else:
            left, bin_, used = capacity, used, used + 1
        bins[i], offsets[i] = bin_, capacity - left
        left -= need
        open_bins[left].append(bin_)
        node = size + left
        while node and not tree[node]:
            tree[node] = 1
            node >>= 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = LENGTH, lot: int = LOT) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each gets.  Reads
    ``pieces`` twice, so pass a written table."""
    lots = -(-pieces.count() // lot)

    def fill(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), capacity)
        first = table.column("lot")[0].as_py() << 32
        return table.drop_columns("lot").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(lots, 1))))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("lot").applyInArrow(fill, schema)


def packed_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenize and pack documents; ``ids`` holds each piece's tokens."""
    path = folder(docs.sparkSession, "packing")
    return pack(saved(token_pieces(docs, tokenizer_definition(tokenizer), with_ids), f"{path}/pieces"))


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    return packed_documents(read_table(spark, tables_dir, "documents"), with_ids=False)
