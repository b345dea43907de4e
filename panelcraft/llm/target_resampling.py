"""Draws the documents that are most like a target, by importance weights of hashed n-grams.

A table of 256 bytes lower-cases A to Z and blanks all separators, so that ``bytes.split``
yields the words of UTF-8 text.  The checksum of an n-gram continues that of its first
words.  Two counts over buckets of checksums, one of the target and one of all documents, give each
bucket its log ratio.  Adding Gumbel noise to a document's sum and taking the highest
sums draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tables import read, stored
from panelcraft.session import materialize, shuffle_partitions

BUCKETS, LONGEST, LEAST_WORDS, PERCENT, SEED = 10_000, 1, 20, 10, 2024
#: Bytes of text that are split at once, which bounds the memory that a very long text takes.
PART_BYTES = 1 << 20
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))


def gram_checksums(text: bytes, longest: int = LONGEST) -> Iterator[list[int]]:
    """Checksums of all runs of 1 to ``longest`` words joined by a space, in lists of bounded size."""
    text = text.translate(_WORD_BYTES)
    at, before = 0, []
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        sums = list(map(crc32, words))
        yield sums[len(before) :]
        spaced = [b" " + w for w in words] if longest > 1 else []
        for more in range(1, longest):
            sums = list(map(crc32, spaced[more:], sums))
            yield sums[max(0, len(before) - more) :]
        at, before = end, words[len(words) - longest + 1 :] if len(words) >= longest else words[: longest - 1]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py() or b""


def _counted(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for sums in gram_checksums(text, longest):
                    found = Counter(sums)
                    np.add.at(total, np.fromiter(found, np.int64, len(found)) % buckets, np.fromiter(found.values(), np.int64, len(found)))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> list[int]:
    """How often the n-grams of all ``texts`` fall into each bucket; a task sends one row for each bucket at most."""
    rows = texts.select("text").mapInArrow(_counted(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = [0] * buckets
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def log_gains(target: list[int], raw: list[int]) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over that in the raw texts, one added to every count."""
    t_all, s_all = sum(target) + len(target), sum(raw) + len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for t, s in zip(target, raw)], np.int64)


def _weighed(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                n_features = weight = n_words = 0
                for k, sums in enumerate(gram_checksums(text, longest)):
                    n_words += 0 if k % longest else len(sums)
                    n_features += len(sums)
                    weight += int(gains[np.array(sums, np.int64) % len(gains)].sum())
                rows.append((n_words, n_features, weight))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return run


def _with_rank(rows: DataFrame, last: int) -> DataFrame:
    """``rows`` with their rank by falling score, then doc_id, and null beyond ``last``.

    Rows are dealt by ranges of the order.  The size of each range, one number, tells where
    the ranks of the next one start, so no task sees all rows.
    """
    order = [F.desc("score"), F.asc("doc_id"), F.asc("weight")]
    ordered = materialize(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order))
    part = F.spark_partition_id()
    placed = ordered.select("*", part.alias("_part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_at"))
    offsets, before = {}, 1
    for r in sorted(placed.groupBy("_part").count().collect()):
        offsets[r["_part"]], before = before, before + r["count"]
    starts = rows.sparkSession.createDataFrame(list(offsets.items()), "_part int, _start long")
    rank = F.col("_start") + F.col("_at")
    return placed.join(F.broadcast(starts), "_part").select(*rows.columns, F.when(rank <= last, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, those like ``target`` first.

    ``docs`` has doc_id and text, ``target`` has text.  Returns for every row of ``docs`` doc_id,
    n_features (its n-grams), weight, score (weight with noise that depends on ``seed`` and
    doc_id alone) and rank, which is null for rows not drawn.  A null or empty text has no
    words, a weight of 0 and is not drawn.  A null id has noise of its own and comes first among
    equal scores.  Rows that share an id are ranked one by one.
    """
    gains = log_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    id_type = dict(docs.dtypes)["doc_id"]
    weighed = docs.select("doc_id", "text").mapInArrow(_weighed(gains, longest), f"doc_id {id_type}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance_scores")
    eligible = F.col("n_words") >= least_words
    last = scored.where(eligible).count() * percent // 100
    columns = "doc_id", "n_features", "weight", "score"
    ranked = _with_rank(scored.where(eligible).select(*columns), last)
    return ranked.union(scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's distribution of words."""
    return resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
