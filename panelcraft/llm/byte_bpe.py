"""Byte-level BPE: encodes texts to token ids by a file of ranks, and decodes them.

Two tiers encode the pre-tokens that the split pattern yields.  A minimal perfect hash
finds whole pre-tokens that are in the vocabulary, for all texts of a batch at once.
Each other distinct pre-token is merged with a heap over its linked bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType

from panelcraft.llm.characters import LETTER, OTHER, WHITE, classes, code_points
from panelcraft.llm.tables import read
from panelcraft.llm.words import mix, pieces, span_hashes

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text encoded at once.  Intermediate arrays take some 50 times as much.
PIECE_BYTES = 256 << 10
#: Merged pre-tokens that one Python process remembers, and the longest of them in bytes.  The
#: store starts anew when it is full, so it takes some 60 MB.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 32
_merged: dict[str, dict[bytes, bytes]] = {}


def pre_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, byte position of each pre-token and the end, first pre-token of each text and the end).

    Yields what this pattern matches: 's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    points, offsets, data, at = code_points(texts)
    n = len(points)
    kind = classes()[points]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    run = edge.copy()
    run[1:n] |= kind[1:] != kind[:-1]
    run[n] = True
    start = run.copy()
    # The last white space before other text stands alone, or joins that text if it is a space.
    last = np.flatnonzero((kind == WHITE) & run[1:] & ~edge[1:])
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    # A lone apostrophe takes a following contraction's letters.
    quote = np.flatnonzero((points == 0x27) & start[:-1] & run[:-1] & run[1:] & ~edge[1:])
    quote = quote[kind[quote + 1] == LETTER]
    padded = np.append(points, [0, 0])
    one, two = padded[quote + 1], np.where(run[quote + 2], 0, padded[quote + 2])
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for a, b in ("re", "ve", "ll"):
        length[(one == ord(a)) & (two == ord(b))] = 2
    quote, length = quote[length > 0], length[length > 0]
    start[quote + 1] = False
    start[quote + 1 + length] = True
    begins = np.flatnonzero(start[:n])
    return data, np.append(at[begins], len(data)), np.searchsorted(begins, offsets)


def _perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements by bucket that give each of n hashes its own slot below n, and the slots' order."""
    n = len(hashes)
    buckets = n // 4 + 1
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    members = np.split(order, np.searchsorted(bucket[order], np.arange(1, buckets)))
    shift, owner = np.zeros(buckets, np.int64), np.full(n, -1)
    tries = np.arange(1, 65, dtype=np.uint64)[:, None]
    free = 0
    for b in sorted(range(buckets), key=lambda b: -len(members[b])):
        own = members[b]
        if len(own) == 1:  # a single hash takes the next free slot, noted as a negative number
            while owner[free] >= 0:
                free += 1
            owner[free], shift[b] = own[0], -free - 1
        elif len(own):
            base = np.uint64(0)
            while True:
                slots = _slots(hashes[own][None, :], tries + base, n)
                fits = (owner[slots] < 0).all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                base += np.uint64(len(tries))
            k = int(np.argmax(fits))
            owner[slots[k]], shift[b] = own, int(tries[k, 0] + base)
    return shift, owner


def _slots(hashes: np.ndarray, shift: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes + shift * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


class Vocabulary:
    """Tokens by id, with the perfect hash over them."""

    def __init__(self, path: str):
        self.path = path
        with open(path, "rb") as lines:
            pairs = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
        self.ranks = {token: rank for rank, token in pairs}
        size = max(self.ranks.values()) + 1
        by_id = [b""] * size
        for rank, token in pairs:
            by_id[rank] = token
        self.data = np.frombuffer(b"".join(by_id), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in by_id])])
        ids = np.array([rank for rank, _ in pairs])
        hashes = span_hashes(self.data, self.starts[ids], self.starts[ids + 1])
        self.shift, owner = _perfect_hash(hashes)
        self.slot_id, self.slot_hash = ids[owner], hashes[owner]

    def find(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The id of each pre-token, or -1 where the vocabulary lacks it."""
        shift = self.shift[(hashes % np.uint64(len(self.shift))).astype(np.int64)]
        slot = np.where(shift < 0, -shift - 1, _slots(hashes, shift.astype(np.uint64), len(self.slot_id)))
        found = self.slot_id[slot]
        same = (self.slot_hash[slot] == hashes) & (self.starts[found + 1] - self.starts[found] == lengths)
        return np.where(same, found, -1)

    def merge(self, token: bytes) -> bytes:
        """Ids, as 32-bit numbers, of a pre-token merged by lowest rank, leftmost first."""
        n, rank_of = len(token), self.ranks.get
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank_of(token[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, to = heappop(heap)
            middle = end[i]
            if not 0 < middle < to or end[middle] != to:
                continue  # one of the two parts has changed since
            end[i], end[middle] = to, 0
            if to < n:
                before[to] = i
                if (r := rank_of(token[i : end[to]])) is not None:
                    heappush(heap, (r, i, end[to]))
            if (left := before[i]) >= 0 and (r := rank_of(token[left:to])) is not None:
                heappush(heap, (r, left, to))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[token[i : end[i]]])
            i = end[i]
        return np.array(ids, "<u4").tobytes()


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file.  The driver reads it once and sends it to the tasks."""
    return Vocabulary(path)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def encode_texts(texts: pa.Array, words: Vocabulary) -> pa.Array:
    """Token ids of each text; null counts as empty."""
    known = _merged.setdefault(words.path, {})
    data, at, first = pre_tokens(texts)
    hashes = span_hashes(data, at[:-1], at[1:])
    ids = words.find(hashes, np.diff(at))
    missing = np.flatnonzero(ids < 0)
    _, sample, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
    raw, merged = data.tobytes(), []
    for i in missing[sample]:
        token = raw[at[i] : at[i + 1]]
        if (found := known.get(token)) is None:
            found = words.merge(token)
            if len(token) <= LONGEST_REMEMBERED:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[token] = found
        merged.append(found)
    sizes = np.ones(len(ids), np.int64)
    lengths = np.array([len(m) // 4 for m in merged], np.int64)
    sizes[missing] = lengths[which]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(starts[-1], np.int32)
    out[starts[:-1][ids >= 0]] = ids[ids >= 0]
    out[_ranges(starts[missing], sizes[missing])] = np.frombuffer(b"".join(merged), "<i4")[_ranges((np.cumsum(lengths) - lengths)[which], lengths[which])]
    return pa.ListArray.from_arrays(pa.array(starts[first], pa.int32()), pa.array(out))


def decode_ids(ids: pa.Array, words: Vocabulary) -> pa.Array:
    """The bytes that lists of token ids stand for; null counts as empty."""
    values = np.asarray(ids.flatten(), np.int64)
    ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.list_value_length(ids), 0)), dtype=np.int64)
    sizes = words.starts[values + 1] - words.starts[values]
    data = words.data[_ranges(words.starts[values], sizes)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def encode(text: Column | str, path: str) -> Column:
    """Column of token ids (array of int) of a text column, by the ranks in the file ``path``."""
    words = vocabulary(path)

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([encode_texts(p.column("text"), words) for p in pieces(batch, "text", PIECE_BYTES)] or [pa.array([], pa.list_(pa.int32()))])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, path: str) -> Column:
    """Column of the bytes that a column of token ids stands for."""
    words = vocabulary(path)

    def run(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, words)

    return F.arrow_udf(run, "binary")(ids)


def packed(ids: Column | str) -> Column:
    """Token ids as little-endian unsigned 32-bit integers in one binary value."""

    def run(lists: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(lists.flatten(), "<i4")
        ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.list_value_length(lists), 0)), dtype=np.int32)
        offsets = np.concatenate([np.zeros(1, np.int32), ends]) * np.int32(4)
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

    return F.arrow_udf(run, "binary")(ids)


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _coded(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """(rows, their token ids, the bytes that these decode to), a little text at a time."""
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES):
            ids = encode_texts(piece.column("text"), words)
            yield piece, ids, decode_ids(ids, words)


def encode_rows(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` in place of the text, ``n_tokens`` and ``restored``.

    ``restored`` says whether the ids decode to the text's own bytes.  A null text is an empty one.
    """
    words = vocabulary(path)
    kept = [c for c in docs.columns if c not in ("text", "ids", "n_tokens", "restored")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, ids, decoded in _coded(batches, words):
            texts = pa.compute.fill_null(piece.column("text").cast(pa.binary()), b"")
            sizes = pa.compute.list_value_length(ids).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*map(piece.column, kept), ids, sizes, pa.compute.equal(texts, decoded)], [*kept, "ids", "n_tokens", "restored"])

    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("n_tokens", LongType()).add("restored", BooleanType())
    return docs.select(*kept, "text").mapInArrow(run, schema)


def _digests(words: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda parts: pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string())
        for piece, ids, decoded in _coded(batches, words):
            sizes = np.asarray(pa.compute.list_value_length(ids)).astype(np.int64)
            ends, data = 4 * np.cumsum(sizes), memoryview(np.ascontiguousarray(ids.flatten(), "<i4").tobytes())
            packed_ids = (data[end - 4 * size : end] for end, size in zip(ends, sizes))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), digest(packed_ids), digest(d.as_buffer() for d in decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.mapInArrow(_digests(vocabulary(rank_file())), schema)
