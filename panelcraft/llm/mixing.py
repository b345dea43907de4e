"""Mixes sources to target weights by Sainte-Lague apportionment of its words.

The mix is as large as the corpus.  Sources get its words by highest quotients of their
targets, and each source's words are dealt to its shards in the same way.  A shard lays
its documents out in seeded order and gives its first words to the mix, starting again
from the front when it owes more than it has.  Single words are dealt at any size of the
corpus, so small sources keep their share beside large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm.tables import read, stored
from panelcraft.session import materialize

#: Documents laid out together in one shard of a source.
SHARD_DOCUMENTS = 20_000
#: Most passes over one source.
MOST_PASSES = 3


def word_count(text: Column | str) -> Column:
    """Number of words, runs of anything but space and the controls 0x09 to 0x0D (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target``, the words that each source gives to a mix as large as all sources.

    ``sources`` has one row for each source with ``source_size`` and ``weight``.  Targets
    follow the weights but stop at ``passes`` times the source's size; what is left over
    is shared by weight among the others until none is above.
    """
    limit = passes * F.col("source_size")
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        full = limit <= F.col("weight") * level
        held, free = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not free or (total - held) / free <= level:
            break
        level = (total - held) / free
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))))


def apportion(parties: DataFrame, within: list[str], votes: str, seats: Column, order: list[str]) -> DataFrame:
    """Add ``quota``: whole seats by highest quotients votes / 1, votes / 3, votes / 5 ...

    Each group of ``within`` deals out its own ``seats``; ties go by ``order``.  Rounding the
    exact shares differs from the result by a few seats at most, so only the quotients
    near the boundary are ranked: about five rows for each party.
    """
    group = Window.partitionBy(*(within or [F.lit(0)]))
    share = F.when(F.col("_all") > 0, F.col(votes) / F.col("_all") * F.col("_seats")).otherwise(0.0)
    slack = F.col("_parties") / (2 * F.greatest("_seats", F.lit(1)))
    near = (
        parties.withColumn("_seats", seats.cast("long"))
        .withColumn("_all", F.sum(votes).over(group))
        .withColumn("_parties", F.count("*").over(group))
        .withColumn("_low", F.greatest(F.lit(0), F.floor(share * (1 - slack) - 1.5)).cast("long"))
        .withColumn("_high", (F.floor(share * (1 + slack) + 0.5) + 1).cast("long"))
        .withColumn("_open", F.col("_seats") - F.sum("_low").over(group))
    )
    ranked = near.withColumn("_seat", F.explode(F.sequence("_low", "_high"))).withColumn(
        "_rank", F.row_number().over(group.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), *order, "_seat"))
    )
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0), 1).otherwise(0))
    keep = [F.first(c).alias(c) for c in parties.columns if c not in order]
    return ranked.groupBy(*order).agg(*keep, (F.first("_low") + won).alias("quota")).select(*parties.columns, "quota")


def mix_to_weights(docs: DataFrame, weights: DataFrame, seed: int = 17) -> DataFrame:
    """How much of each document a mix of the sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight`` (a
    source without a weight, or with null, gives nothing; the null source may have one).
    Returns one row for each document: doc_id, source, size (words), source_size, target
    and taken (words, repeats counted).  A document is taken whole as often as its shard is
    passed, but for the one where a shard's share ends.  Equal seeds give equal mixes.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    priced = weights.select(F.col("source").alias("_source"), "weight")
    sources = sources.join(priced, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = materialize(sources.withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))).withColumn("source_key", F.struct(F.col("source").isNull().alias("none"), "source")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = apportion(source_targets(sources), [], "target", F.lit(total), ["source_key"])
    sources = stored(sources.withColumn("_shards", F.ceil(F.col("_documents") / SHARD_DOCUMENTS)), "source_quotas")

    place = F.xxhash64(F.lit(seed), "doc_id")
    known = sources.select(F.col("source").alias("_source"), "source_key", "source_size", "target", "_shards", F.col("quota").alias("source_quota"))
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("shard", F.pmod(place, "_shards"))
    shards = placed.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    shards = shards.withColumn("cell", F.struct("source_key", "shard"))
    shards = stored(apportion(shards, ["source_key"], "shard_size", F.col("source_quota"), ["cell"]).select("cell", "shard_size", "quota"), "shard_quotas")

    layout = Window.partitionBy("cell").orderBy(place, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    owed = F.least(F.col("quota"), MOST_PASSES * F.col("shard_size"))
    passes = F.when(F.col("shard_size") > 0, F.floor(owed / F.col("shard_size"))).otherwise(0)
    rest = owed - passes * F.col("shard_size") - F.coalesce(F.sum("size").over(layout), F.lit(0))
    return (
        placed.withColumn("cell", F.struct("source_key", "shard"))
        .join(shards, "cell")
        .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def tiered_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, 5, 2, 1 ... for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    tier = (F.row_number().over(order) - 1) % 3
    return docs.select("source").distinct().select("source", F.when(tier == 0, 5.0).when(tier == 1, 2.0).otherwise(1.0).alias("weight"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents with weights 5, 2 and 1 dealt to the sources in turn."""
    docs = read(spark, base_dir, "documents")
    return mix_to_weights(docs, tiered_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out or repeated, each document whole.

    The document where a shard's share ends is rounded to whole copies.
    """
    mix = mix_to_weights(docs, tiered_weights(docs)).where("size > 0")
    copies = mix.select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies.dropDuplicates(["doc_id"]), "doc_id")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
