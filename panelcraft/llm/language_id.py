"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters by
rank.  A document is compared with each profile by the out-of-place distance: how far
each of its own most frequent n-grams stands from its place there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.characters import LETTER, classes, code_points, lower_case
from panelcraft.llm.tables import read
from panelcraft.llm.words import mix, pieces

PROFILE_SIZE, LONGEST = 300, 3
UNKNOWN = "und"
_GRAM = np.uint64(2**32 - 1)


def _counted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, count) of all n-grams of the texts' words in lower case.

    Everything but letters is one blank between words.  N-grams are 32-bit hashes.
    """
    points, offsets, _, _ = code_points(texts)
    letter = classes()[points] == LETTER
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = letter.copy()
    keep[1:] |= letter[:-1] & (text_of[1:] == text_of[:-1])  # the first blank after a word
    blank = np.uint64(1)
    x = np.where(letter, lower_case()[points].astype(np.uint64) + np.uint64(1), blank)[keep]
    text_of = text_of[keep].astype(np.uint64)
    keys, gram = [], np.zeros(len(x), np.uint64)
    for n in range(1, LONGEST + 1):
        gram = (gram[: len(x) - n + 1] << np.uint64(21)) | x[n - 1 :] if len(x) >= n else gram[:0]
        whole = text_of[: len(gram)] == text_of[n - 1 :] if len(gram) else np.zeros(0, bool)
        if n == 1:
            whole = x != blank
        keys.append((text_of[: len(gram)][whole] << np.uint64(32)) | (mix(gram[whole]) & _GRAM))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), keys & _GRAM, counts


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for piece in pieces(batch, "text"):
            names, of_text = np.unique(np.array(piece.column("lang").to_pylist(), object), return_inverse=True)
            text, gram, count = _counted(piece.column("text"))
            for k, name in enumerate(names):
                own = of_text[text] == k
                old = totals.get(name, (gram[:0], count[:0]))
                grams, place = np.unique(np.concatenate([old[0], gram[own]]), return_inverse=True)
                totals[name] = grams, np.bincount(place, np.concatenate([old[1], count[own]]), len(grams)).astype(np.int64)
    for name, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, by rank, from all labelled texts.

    Returns ``PROFILE_SIZE`` numbers for each language; rows without a language or text
    are left out.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    counts = labelled.mapInArrow(_training_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE_SIZE)
    rows = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams")).orderBy("lang").collect()
    return {r["lang"]: np.array([g["gram"] for g in r["grams"]], np.uint64) for r in rows}


def _nearest(texts: pa.Array, profiles: dict[str, np.ndarray]) -> pa.Array:
    text, gram, count = _counted(texts)
    rare = np.uint64(2**20 - 1) - np.minimum(count, 2**20 - 1).astype(np.uint64)
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (rare << np.uint64(32)) | gram)
    text, gram = (keys >> np.uint64(52)).astype(np.int64), keys & _GRAM
    rank = np.arange(len(text)) - np.searchsorted(text, np.arange(len(texts)))[text]
    text, gram, rank = (a[rank < PROFILE_SIZE] for a in (text, gram, rank))
    n = np.bincount(text, minlength=len(texts))
    distance = np.full((max(1, len(profiles)), len(texts)), np.inf)
    for k, profile in enumerate(profiles.values()):
        order = np.argsort(profile)
        place = np.minimum(np.searchsorted(profile[order], gram), len(profile) - 1)
        out = np.where(profile[order][place] == gram, np.abs(order[place] - rank), PROFILE_SIZE)
        distance[k] = np.bincount(text, out, len(texts))
    best, known = distance.argmin(axis=0), (n > 0) & bool(profiles)
    names = np.array([*profiles, UNKNOWN], object)
    score = np.where(known, 1 - np.where(known, distance.min(axis=0), 0) / np.maximum(n, 1) / PROFILE_SIZE, 0.0)
    return pa.StructArray.from_arrays([pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(score.clip(0, 1))], ["lang", "score"])


def nearest_language(text: Column | str, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of the language whose profile is nearest and a score from 0 to 1.

    A null text, one without letters, or a missing set of profiles gives ``und`` and 0.
    Of two profiles equally near, the one first in order of name wins.
    """

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        empty = pa.StructArray.from_arrays([pa.array([], pa.string()), pa.array([], pa.float64())], ["lang", "score"])
        return pa.concat_arrays([_nearest(p.column("text"), profiles) for p in pieces(batch, "text")] or [empty])

    return F.arrow_udf(run, "lang string, score double")(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents; profiles come from three quarters of them."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), nearest_language("text", profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
