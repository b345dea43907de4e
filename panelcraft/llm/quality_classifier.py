"""Quality classifier that joins a document's own evidence with that of its site.

A logistic model on the make-up of the text gives each document a probability of being
good.  Sites (hosts) and their sections (paths) get posteriors by hierarchical empirical
Bayes: a section is shrunk toward its host and a host toward the whole corpus, the more
the fewer documents it has.  A document's verdict adds both kinds of evidence.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.labelled import labelled_sample
from panelcraft.llm.tables import read, stored

LEAST_PROBABILITY = 0.5
#: Characters whose shares of a text describe its make-up.
KINDS = {
    "upper": r"\p{Lu}",
    "letters": r"\p{L}",
    "digits": r"\p{N}",
    "marks": r"[#*$%&<>=~^\\_{}]",
    "bars": r"\|",
    "shouts": r"[!?]",
    "stops": r"[.,;:]",
}
#: A word that the next one repeats.
_STUTTER = r"(?<!\S)(\S++)(?=\s+\1(?!\S))"
_EDGE = 1e-4


def _features(text: Column) -> dict[str, Column]:
    """Shares of character kinds, of repeated lines and of words said twice in a row, each from 0 to 1."""
    size = F.greatest(F.length(text), F.lit(1))
    lines = F.split(text, "\n")
    shares = {name: F.regexp_count(text, F.lit(kind)) / size for name, kind in KINDS.items()}
    stutter = F.regexp_count(text, F.lit(_STUTTER)) / F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    return shares | {"repeated": 1 - F.size(F.array_distinct(lines)) / F.size(lines), "stutter": stutter}


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(_EDGE)), F.lit(1 - _EDGE))
    return F.log(p / (1 - p))


def text_evidence(labelled: DataFrame) -> Column | None:
    """Fit the logistic model on texts with ``_label`` 0 or 1; gives the probability as a column of ``text``.

    None if the labels hold no two classes.
    """
    text = F.coalesce("text", F.lit(""))
    features = _features(text)
    rows = labelled.select(F.col("_label").cast("double").alias("label"), *[c.alias(n) for n, c in features.items()]).coalesce(8).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(VectorAssembler(inputCols=[*features], outputCol="features").transform(rows))
    finally:
        rows.unpersist()
    total = F.lit(float(fitted.intercept))
    for weight, feature in zip(fitted.coefficients, features.values()):
        total = total + F.lit(float(weight)) * feature
    return 1 / (1 + F.exp(-total))


def _strength(groups: DataFrame, mean: Column) -> float:
    """Documents that the prior of a level counts for, by the method of moments.

    The variance of the groups' means about the level above, beyond what chance
    explains, tells how far groups differ; groups that hardly differ get a strong prior.
    """
    inside = F.greatest(mean * (1 - mean), F.lit(_EDGE))
    rate = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (rate - mean) ** 2).alias("apart"), F.sum(inside).alias("chance"), F.sum("n").alias("n"), F.sum(F.col("n") * inside).alias("inside")
    ).first()
    if not row["n"]:
        return 10.0
    between = max((row["apart"] - row["chance"]) / row["n"], 0.0)
    return min(max(row["inside"] / row["n"] / between - 1, 1.0), 1e4) if between > 0 else 1e4


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Probability of good quality for each document.

    ``docs`` has doc_id and text; ``labels`` has doc_id and quality (0 or 1).  Returns doc_id,
    text_score (the text's own evidence), site_score (posterior of its section without the
    document itself), score and ``kept`` (score of at least 0.5).  A null host or path is a group
    of its own.  A text without letters or digits scores 0.  Without labels of both
    classes every other text is kept with score 1.
    """
    evidence = text_evidence(labelled_sample(docs.select("doc_id", "text"), labels))
    text = F.coalesce("text", F.lit(""))
    own = F.lit(1.0) if evidence is None else evidence
    scored = docs.select(
        "doc_id", F.xxhash64(host.isNull(), host).alias("host"), F.xxhash64(path.isNull(), path, host.isNull(), host).alias("path"),
        F.when(text.rlike(r"[\p{L}\p{N}]"), own).alias("p"),
    )
    scored = stored(scored, "text_scores")
    paths = stored(scored.groupBy("host", "path").agg(F.coalesce(F.sum("p"), F.lit(0.0)).alias("good"), F.count("p").alias("n")), "sections")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    every = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    mean = every["good"] / every["n"] if every["n"] else 0.5
    host_strength = _strength(hosts, F.lit(mean))
    hosts = hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n"))
    sites = paths.join(hosts, "host").withColumn("host_mean", (host_strength * F.lit(mean) + F.col("host_good")) / (host_strength + F.col("host_n")))
    path_strength = _strength(sites, F.col("host_mean"))

    p = F.coalesce("p", F.lit(0.0))
    one = F.when(F.col("p").isNull(), 0).otherwise(1)
    above = (host_strength * F.lit(mean) + F.col("host_good") - p) / (host_strength + F.col("host_n") - one)
    site = (path_strength * above + F.col("good") - p) / (path_strength + F.col("n") - one)
    joint = _logit(F.col("p")) + _logit(F.col("site_score")) - _logit(F.lit(mean))
    return (
        scored.join(sites.drop("host", "host_mean"), "path")
        .withColumn("site_score", F.least(F.greatest(site, F.lit(0.0)), F.lit(1.0)))
        .withColumn("score", F.when(F.col("p").isNull(), 0.0).otherwise(F.lit(1.0) if evidence is None else 1 / (1 + F.exp(-joint))))
        .select("doc_id", F.col("p").alias("text_score"), "site_score", "score", (F.col("score") >= LEAST_PROBABILITY).alias("kept"))
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of all documents; a source is a host and each language in it a section."""
    return classify(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), F.col("source"), F.col("lang"))
