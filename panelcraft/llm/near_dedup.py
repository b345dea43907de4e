"""Near-duplicate documents by HyperMinHash signatures and exact verification.

A document is the set of its five-word shingles.  Every set is hashed into 128
buckets; a bucket keeps only its smallest hash, compressed to the count of leading
zeros and ten mantissa bits.  Four registers form a band, and documents that share a
band are candidates.  The share of equal registers, corrected for chance collisions,
estimates the Jaccard similarity; what may reach the threshold is confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelcraft.llm.tables import read, stored
from panelcraft.llm.words import find_words, mix, pieces
from panelcraft.operators.components import connected_components

SHINGLE_WORDS = 5
BUCKETS, ROWS_PER_BAND, MANTISSA_BITS = 128, 4, 10
HASH_BITS = 52  # of a shingle; the other bits of a 64-bit key hold the document's place in its piece
VALUE_BITS = HASH_BITS - 7
#: Members up to which a bucket's pairs are listed.  Larger buckets are compared in blocks, each of at
#: most about so many members and shingles, and so many columns at a time.
LISTED, BLOCK_MEMBERS, BLOCK_SHINGLES, BLOCK_COLUMNS = 16, 256, 500_000, 4096
#: Chance that two unrelated registers agree, for sets of like size.
COLLISION = 0.169919487159739 * 2.0**-MANTISSA_BITS
#: For every bucket, the order in which an empty one borrows from the others.
_BORROW = np.stack([np.random.default_rng(1000 + b).permutation(BUCKETS) for b in range(BUCKETS)])


def _shingles(texts: pa.Array) -> np.ndarray:
    """Sorted distinct keys: the text's index above its 52-bit shingle hashes."""
    words = find_words(texts)
    h, counts, text_of = words.hashes, words.counts, words.text_of
    left = np.repeat(words.first[1:], counts) - np.arange(len(h))  # words from here to the end of the text
    found = []
    for size in range(1, SHINGLE_WORDS + 1):
        whole = (left == size) & (counts[text_of] == size) if size < SHINGLE_WORDS else left >= size
        at = np.flatnonzero(whole)
        key = np.full(len(at), size, np.uint64)
        for k in range(size):
            key = (key + h[at + k]) * np.uint64(0x9FB21C651E98DF25)
            key ^= key >> np.uint64(29)
        found.append((text_of[at].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(key) >> np.uint64(64 - HASH_BITS)))
    return np.unique(np.concatenate(found))


def _registers(keys: np.ndarray, n_texts: int) -> np.ndarray:
    """HyperMinHash registers, one row of 128 for each text; texts without shingles have zeros."""
    bucket = keys >> np.uint64(VALUE_BITS)
    head = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), bucket[1:] != bucket[:-1]]))
    value = keys[head] & np.uint64((1 << VALUE_BITS) - 1)
    zeros = np.uint64(VALUE_BITS) - np.frexp(value.astype(np.float64))[1].astype(np.uint64)
    mantissa = ((value << zeros) >> np.uint64(VALUE_BITS - 1 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    registers, full = np.zeros(n_texts * BUCKETS, np.uint16), np.zeros(n_texts * BUCKETS, bool)
    place = bucket[head].astype(np.int64)
    registers[place], full[place] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa, True
    registers, full = registers.reshape(-1, BUCKETS), full.reshape(-1, BUCKETS)
    row, col = np.nonzero(~full & full.any(axis=1, keepdims=True))
    for step in range(BUCKETS):
        source = _BORROW[col, step]
        hit = full[row, source]
        registers[row[hit], col[hit]] = registers[row[hit], source[hit]]
        row, col = row[~hit], col[~hit]
        if not len(row):
            break
    return registers


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            n = len(piece)
            keys = _shingles(piece.column("text"))
            size = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=n)
            shingle = keys & np.uint64((1 << HASH_BITS) - 1)
            ends = np.concatenate([[0], np.cumsum(size)])
            digests = []
            for salt in (1, 2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingle * np.uint64(4) + np.uint64(salt)), dtype=np.uint64)])
                digests.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
            bands = _registers(keys, n).reshape(-1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(size), *map(pa.array, digests), _lists(bands, np.full(n, BUCKETS // ROWS_PER_BAND))],
                ["id", "n_shingles", "digest_a", "digest_b", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            keys = _shingles(piece.column("text"))
            size = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(piece))
            shingle = (keys & np.uint64((1 << HASH_BITS) - 1)).view(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("id"), _lists(shingle, size)], ["id", "shingles"])


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity from the share of equal registers, less what chance adds."""
    if not len(a):
        return pd.Series([], dtype=float)
    same = np.stack(a.to_numpy()).view(np.uint16) == np.stack(b.to_numpy()).view(np.uint16)
    return pd.Series((same.mean(axis=1) - COLLISION) / (1 - COLLISION))


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold.

    The estimate drops a pair only when it lies five standard errors below the
    threshold; for short texts, whose few shingles make it rough, it drops none.
    """
    side = lambda df, name, column, to: df.select(F.col("id").alias(name), F.col(column).alias(to))
    error = F.sqrt(F.lit(0.1875) / F.least(F.lit(BUCKETS), "size_a", "size_b"))
    likely = (
        pairs.join(signatures.select(F.col("id").alias("a"), F.col("bands").alias("bands_a"), F.col("n_shingles").alias("size_a")), "a")
        .join(signatures.select(F.col("id").alias("b"), F.col("bands").alias("bands_b"), F.col("n_shingles").alias("size_b")), "b")
        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        .where(_estimate("bands_a", "bands_b") >= percent / 100 - 5 * error)
        .select("a", "b")
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        likely.join(side(sets, "a", "shingles", "set_a"), "a")
        .join(side(sets, "b", "shingles", "set_b"), "b")
        .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (bucket, id, ...) with their component, of the buckets that hold more than one component."""
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    return placed.join(mixed, "bucket", "left_semi")


def _possible_members(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members that can still have a link in their bucket, with ``size`` and ``common``.

    ``common`` counts the member's shingles that any other member of any bucket has.  No
    intersection is larger, which rules out links with even the smallest set of the bucket.
    """
    inside = sets.join(placed.select("id").distinct(), "id", "left_semi")
    single = inside.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1")
    own = single.groupBy("id").agg(F.count("*").alias("own"))
    sizes = inside.select("id", F.size("shingles").alias("size")).join(own, "id", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    placed = stored(placed.join(sizes, "id"), "member_sizes")
    smallest = placed.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return placed.join(smallest, "bucket").where((100 + percent) * F.col("common") >= percent * (F.col("size") + F.col("smallest"))).drop("smallest")


def _block_links(percent: int):
    """Links that join the components of two blocks of members, at most one fewer than there are components.

    The product of two matrices, members by shingles, gives the size of every intersection.
    """

    def run(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        component = np.asarray(members.column("component").combine_chunks().dictionary_encode().indices)
        sets = members.column("shingles").combine_chunks()
        size = np.asarray(pa.compute.list_value_length(sets)).astype(np.int64)
        _, column, times = np.unique(np.asarray(sets.flatten()), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(size)), size)
        shared = times[column] > 1
        column, row = (np.cumsum(times > 1) - 1)[column[shared]], row[shared]
        own, i, j = (np.asarray(members.column(c)) for c in ("own", "i", "j"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        common = np.zeros((len(left), len(right)), np.float32)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
            part = slice(*np.searchsorted(column, [start, start + BLOCK_COLUMNS]))
            held = np.zeros((len(size), BLOCK_COLUMNS), np.float32)
            held[row[part], column[part] - start] = 1
            common += held[left] @ held[right].T
        linked = 100 * common >= percent * (size[left][:, None] + size[right][None, :] - common)
        a, b = np.nonzero(linked & (component[left][:, None] != component[right][None, :]))
        a, b = left[a], right[b]
        _, first = np.unique(component[a] * np.int64(len(size)) + component[b], return_index=True)
        root, kept = list(range(len(size))), []
        for k in first:
            x, y = component[a[k]], component[b[k]]
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[x] = y
                kept.append(k)
        ids = members.column("id")
        return pa.table({"a": ids.take(pa.array(a[kept])), "b": ids.take(pa.array(b[kept]))})

    return run


def _crowded_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that meet in a bucket with many members, without listing its pairs.

    A bucket's members are dealt to blocks, and every two blocks are compared in a task of their
    own.  Each member is sent once for each block, not once for each other member.
    """
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    dealt = placed.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.select("bucket", "id", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("bucket", "id", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    id_type = dict(placed.dtypes)["id"]
    return dealt.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(_block_links(percent), f"a {id_type}, b {id_type}")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """Groups of documents whose shingle sets have ``percent`` of their union in common.

    Returns one row for each document: its id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (true for that document alone).
    Letters A to Z match in either case.  A text of one to four words is one shingle; a
    null text or one without words has none and links with nothing.  Repeated rows share
    their group.  Ids must not be null.

    Documents with equal sets are one class and continue as one representative.  In a
    band's bucket each representative is first compared with the smallest id there.  Where
    that leaves several groups, texts too much of which occurs nowhere else are set aside, as they
    can have no link, and the others are compared with the one that has the least text of its
    own.  Only representatives that are still apart are then compared with each other, in blocks
    where they are many, so a large group of copies needs about two comparisons for each copy.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(
        texts.mapInArrow(_sign, f"id {dict(texts.dtypes)['id']}, n_shingles long, digest_a long, digest_b long, bands array<long>"),
        "signatures",
    )
    digest = ["digest_a", "digest_b"]
    classes = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("representative"))
    classes = stored(classes, "classes")
    signatures = signed.join(classes.select(F.col("representative").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    bands = signatures.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    members = stored(bands.join(shared.select("bucket", "hub"), "bucket"), "band_members")
    candidates = members.select("id").distinct()
    signatures = stored(signatures.join(candidates, "id", "left_semi"), "candidate_signatures")
    sets = texts.join(candidates, "id", "left_semi").mapInArrow(_sets, f"id {dict(texts.dtypes)['id']}, shingles array<long>")
    sets = stored(sets.dropDuplicates(["id"]), "shingle_sets")

    first = members.where("id > hub").groupBy(F.col("id").alias("b")).agg(F.min("hub").alias("a")).select("a", "b")
    links = stored(_confirmed(first, signatures, sets, percent), "links")
    groups = connected_components(links)

    placed = stored(_open_buckets(members.select("bucket", "id"), groups), "open_buckets")
    placed = stored(_possible_members(placed, sets, percent), "possible_members")
    own_share = (F.col("size") - F.col("common")) / F.col("size")
    centre = placed.groupBy("bucket").agg(F.min(F.struct(own_share, "id", "component")).alias("centre"))
    second = placed.join(centre, "bucket").where("component <> centre.component").select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(links.union(_confirmed(second, signatures, sets, percent)), "centre_links")
    groups = connected_components(links)

    placed = _open_buckets(placed.drop("component"), groups)
    counts = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    placed = stored(placed.join(counts, "bucket"), "apart_members")
    few, many = placed.where(F.col("n") <= LISTED), placed.where(F.col("n") > LISTED)
    left, right = (few.select("bucket", *[F.col(c).alias(f"{c}_{n}") for c in ("id", "component", "size", "common")]) for n in "ab")
    within_reach = (100 + percent) * F.least("common_a", "common_b") >= percent * (F.col("size_a") + F.col("size_b"))
    apart = left.join(right, "bucket").where("component_a < component_b").where(within_reach).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    more = stored(_confirmed(apart, signatures, sets, percent).union(_crowded_links(many, sets, percent)), "more_links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    component = classes.join(groups.withColumnRenamed("node", "representative"), "representative", "left").select(
        *digest, F.coalesce("component", "representative").alias("component_id")
    )
    return signed.join(component, digest, "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read(spark, base_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group.

    Rows that share an id are one document.  Those with a null id are left out.
    """
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
