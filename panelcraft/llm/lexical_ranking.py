"""Ranks documents for query items by their shared words, as dense matrix products.

A document's impact for a term grows with the term's occurrences and shrinks with the
document's length; a term's weight grows with its rarity.  Items are taken in blocks with a
compact vocabulary of their own.  For each block and each tile of documents, tiles of the
weights (items by terms) and of the impacts (documents by terms) are multiplied in float64.
All entries are integers and a tile's sums stay below 2**53, so the products are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tables import read, stored
from panelcraft.llm.words import NOT_ALPHANUMERIC, find_words, pieces

TOP = 10
#: Documents, items and terms of one product.
DOCUMENTS, ITEMS, TERMS = 512, 64, 2048
#: Items are sent to the tasks in groups of so many terms (16 MB), one pass over the documents for each.
GROUP_TERMS = 2_000_000
#: Stands for a null document id while scores are compared, so that it loses every tie.
_NO_ID = 2**63 - 1


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = find_words(piece.column("text"), separators=NOT_ALPHANUMERIC)
            offsets = pa.array(words.first, pa.int32())
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.ListArray.from_arrays(offsets, pa.array(words.hashes.view(np.int64)))], ["id", "terms"])


def _profiles(vocabulary: np.ndarray):
    """For each document its id, number of terms, and the places in ``vocabulary`` and occurrences of those found there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), separators=NOT_ALPHANUMERIC)
                hashes = words.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                found = vocabulary[place] == hashes
                key, times = np.unique(words.text_of[found] * len(vocabulary) + place[found], return_counts=True)
                offsets = pa.array(np.searchsorted(key, np.arange(len(piece) + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (key % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(words.counts.astype(np.int64)), *lists], ["id", "n", "terms", "times"])

    return run


def _best(found: list[tuple[np.ndarray, ...]], top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` highest scores of each item among (item, score, id); equal scores go to smaller ids."""
    item, score, ids = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -score, item))
    item, score, ids = item[order], score[order], ids[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return tuple(x[rank < top] for x in (item, score, ids))


def _tile_scores(blocks: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first item, scores of all documents for the block's items) for each block of items."""
    for first, owner, terms in blocks:
        own = np.unique(terms)
        scores = np.zeros((int(owner[-1]) + 1, n_docs), np.int64)
        for at in range(0, len(own), TERMS):
            tile = own[at : at + TERMS]
            inside = (terms >= tile[0]) & (terms <= tile[-1])
            query = np.zeros((len(scores), len(tile)))
            query[owner[inside], np.searchsorted(tile, terms[inside])] = weights[terms[inside]]
            column = np.minimum(np.searchsorted(tile, term), len(tile) - 1)
            hit = tile[column] == term
            documents = np.zeros((n_docs, len(tile)))
            documents[doc[hit], column[hit]] = impact[hit]
            # A weight is below 2**16 and an impact below 2**20, so 2,048 products add up to less than 2**47.
            scores += (query @ documents.T).astype(np.int64)
        yield first, scores


def _scores(item_ids: pa.Array, blocks: list, weights: np.ndarray, n_all: int, terms_all: int, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 3]
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                tile = batch.slice(at, DOCUMENTS)
                ids = np.asarray(pa.compute.fill_null(tile.column("id"), _NO_ID))
                # Python's own integers, as length times documents may exceed 64 bits.
                length = np.array([10 + 90 * n * n_all // terms_all for n in tile.column("n").to_pylist()], np.int64)
                doc = np.repeat(np.arange(len(tile)), np.asarray(pa.compute.list_value_length(tile.column("terms"))))
                term, times = (np.asarray(tile.column(c).flatten()).astype(np.int64) for c in ("terms", "times"))
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                for first, scores in _tile_scores(blocks, weights, doc, term, impact, len(tile)):
                    # Everything that reaches the tile's own top score number ``top`` stays, ties included.
                    least = np.partition(scores, -top, axis=1)[:, -top] if len(tile) > top else np.zeros(len(scores), np.int64)
                    item, column = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                    best.append((item + first, scores[item, column], ids[column]))
            best = [_best(best, top)]
        item, score, ids = best[0]
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(item)), pa.array(ids), pa.array(score)], ["item_id", "doc_id", "score"])

    return run


def _groups(items: DataFrame) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Items with their distinct terms, in groups of bounded size."""
    ids, terms, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["id"])
        terms.append(np.unique(np.array(row["terms"], np.int64)))
        size += len(terms[-1])
        if size >= GROUP_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; scores of 0 are left out, and equal scores
    go by ascending doc_id.  Terms are runs of ASCII letters and digits and of all other
    characters beyond ASCII; only A to Z match in either case.  A null text has no terms.  Rows
    that share an item_id are one item with the terms of all.  Every row of ``docs`` is a
    document of its own, and one with a null id comes last among equals.  Ids of documents
    are integers.
    """
    spark, id_type = docs.sparkSession, dict(items.dtypes)["item_id"]
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    terms = items.select(F.col("item_id").alias("id"), "text").mapInArrow(_item_terms, f"id {id_type}, terms array<long>")
    terms = stored(terms.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0), "item_terms")
    schema = f"item_id {id_type}, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for ids, term_lists in _groups(terms.orderBy("id")):
        vocabulary = np.unique(np.concatenate(term_lists))
        profiles = stored(texts.mapInArrow(_profiles(vocabulary), "id long, n long, terms array<int>, times array<int>"), "term_profiles")
        n_all, terms_all = profiles.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.full(len(vocabulary), float(math.floor(1000 * math.log(2 * n_all + 2))))
        for row in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[row["term"]] = math.floor(1000 * math.log((2 * n_all + 2) / (2 * row["count"] + 1)))
        blocks = []
        for first in range(0, len(ids), ITEMS):
            lists = term_lists[first : first + ITEMS]
            blocks.append((first, np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.searchsorted(vocabulary, np.concatenate(lists))))
        item_ids = pa.array(ids)
        found = found.union(profiles.where(F.size("terms") > 0).mapInArrow(_scores(item_ids, blocks, weights, n_all, terms_all, top), schema))
    found = found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
    return found.selectExpr(
        "item_id", "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id ASC NULLS LAST) AS rank", "doc_id", "score"
    ).where(F.col("rank") <= top)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
