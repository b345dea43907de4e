"""Near-duplicate embeddings by int8 tile products with exact error bounds.

Unit vectors are rounded to int8 steps.  The length of each vector's rounding error is known,
so a product of two rounded vectors bounds their cosine from both sides.  Only pairs
that the bounds leave open are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tables import read, stored
from panelcraft.operators.components import connected_components

LEAST_COSINE = 0.95
#: Vectors of one block; a task compares two blocks, a strip of rows at a time.
BLOCK, STRIP = 8192, 1024
#: Covers rounding in the bounds' own double-precision arithmetic.
_SLACK = 1e-9


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 steps, size of a step and length of the rounding error, for each unit vector."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    rounded = np.rint(unit / step).astype(np.int8)
    return rounded, step[:, 0], np.linalg.norm(unit - rounded * step, axis=1)


def _tile(table: pa.Table, least: float) -> pa.Table:
    """Links between the two blocks of one tile, as a row for each vector that has any.

    ``label`` is the smallest class that the tile's links lead to.
    """
    block = np.asarray(table.column("block"))
    row, col, dim = (int(table.column(c)[0].as_py()) for c in ("row", "col", "dim"))
    ids, weight = np.asarray(table.column("class_id")), np.asarray(table.column("copies"))
    order = np.lexsort((ids, block != row))
    ids, weight, block = ids[order], weight[order], block[order]
    unit = np.asarray(table.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, dim)[order]
    unit = unit / np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    steps, step, error = _quantised(unit)
    # Products of int8 values are whole numbers; float32 holds them exactly up to 2^24, float64 beyond.
    exact = steps.astype(np.float32 if dim * 127 * 127 < 2**24 else np.float64)
    n_rows = int((block == row).sum())
    first = 0 if row == col else n_rows
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, n_rows, STRIP):
        a = slice(at, min(at + STRIP, n_rows))
        right = max(first, at) if row == col else first
        about = (exact[a] @ exact[right:].T) * step[a, None] * step[None, right:]
        bound = error[a, None] * (1 + error[None, right:]) + error[None, right:] + _SLACK
        i, j = np.nonzero(about + bound >= least)
        sure = about[i, j] - bound[i, j] >= least
        i, j = i + at, j + right
        keep = i < j
        i, j, sure = i[keep], j[keep], sure[keep]
        open_ = np.flatnonzero(~sure)
        for k in range(0, len(open_), 1 << 16):
            part = open_[k : k + (1 << 16)]
            sure[part] = np.einsum("ij,ij->i", unit[i[part]], unit[j[part]]) >= least
        i, j = i[sure], j[sure]
        links += np.bincount(i, weight[j], len(ids)).astype(np.int64) + np.bincount(j, weight[i], len(ids)).astype(np.int64)
        # Spread the smallest place along the links until nothing changes.
        while True:
            low = np.minimum(label[i], label[j])
            before = label.copy()
            np.minimum.at(label, label[i], low)
            np.minimum.at(label, label[j], low)
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
            label = label[label]
            if (label == before).all():
                break
    has = links > 0
    return pa.table({"class_id": ids[has], "links": links[has], "label": ids[label[has]]})


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least ``least``, and the groups they form.

    Returns one row for each vector: its id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (true for that id).
    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing,
    as do vectors of different length.  Equal vectors are compared once, as one class.

    Classes are dealt to blocks of bounded size, and each pair of blocks is one task.  The
    number of comparisons grows with the square of the number of different vectors, which is
    the price of finding every link.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    digest = [F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b")]
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))))
    keyed = stored(rows.select("id", F.col("vector").isNotNull().alias("usable"), *digest), "vector_keys")
    classes = stored(keyed.where("usable").groupBy("key_a", "key_b").agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "vector_classes")
    blocks = max(1, -(-classes.count() // BLOCK))

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (
        rows.where("vector is not null")
        .join(classes.select(F.col("class_id").alias("id"), "class_id", "copies"), "id")
        .dropDuplicates(["class_id"])
        .select("class_id", "copies", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("class_id"), F.lit(blocks)).cast("int").alias("block"))
        .withColumn("other", other)
        .withColumn("row", F.least("block", "other"))
        .withColumn("col", F.greatest("block", "other"))
        .drop("other")
    )
    found = stored(dealt.groupBy("dim", "row", "col").applyInArrow(lambda t: _tile(t, least), "class_id long, links long, label long"), "tile_links")
    groups = connected_components(found.select("class_id", "label")).withColumnRenamed("node", "class_id")
    linked = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    placed = classes.join(linked, "class_id", "left").join(groups, "class_id", "left")
    component = F.coalesce("component", "class_id", "id")
    return keyed.join(placed.withColumn("usable", F.lit(True)), ["usable", "key_a", "key_b"], "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read(spark, base_dir, "embeddings"))
