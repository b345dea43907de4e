"""Quality rules: word and repetition limits, then a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams (one and two tokens) describe trusted texts and the
raw corpus.  A document's score is the mean log ratio of the two over its n-grams, and a
fixed threshold decides.  Everything runs as SQL functions inside Spark's engine.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.tables import read, stored

LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 20, 30, 8
BUCKETS = 10_000
#: Ids of trusted texts sent to the tasks at once (some 30 MB); more take one pass over the texts for each such slice.
TRUSTED_AT_ONCE = 1_000_000
#: N-grams of the raw corpus that the trusted counts start from.
PRIOR = 1000
#: Lowest mean log ratio (natural logarithm) of a document that stays.
LEAST_SCORE = -0.25
_SPACE = r"[\x20\x09-\x0D]"
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def _pairs(hashes: Column, size: int) -> Column:
    """Hashes of every ``size`` neighbouring elements of an array of hashes."""
    at = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))


def measure(docs: DataFrame, *more: str) -> DataFrame:
    """Word and repetition counts of each document (doc_id, text); a null text has no words.

    Columns named in ``more`` are carried along.

    ``n_repeat_words`` counts the words inside windows of eight words that occur at least twice
    in the text.  Sorting the windows' hashes, with the position in the low bits, brings
    equal windows together, so the work grows with the text and not with its square.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    head = lambda x: x - F.pmod(x, F.col("_room"))
    return (
        docs.select(
            "doc_id",
            *more,
            F.transform(F.filter(F.split(text, _SPACE + "+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("_words"),
            (F.length(text) - F.regexp_count(text, F.lit(_SPACE))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            lines.alias("_lines"),
        )
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_room", F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n_words") + 2))).cast("long"))
        .withColumn("_windows", _pairs(F.col("_words"), WINDOW))
        .withColumn("_windows", F.sort_array(F.transform("_windows", lambda h, i: head(h) + i)))
        .withColumn(
            "_starts",
            F.filter("_windows", lambda x, i: F.coalesce(head(x) == head(F.get("_windows", i - 1)), F.lit(False)) | F.coalesce(head(x) == head(F.get("_windows", i + 1)), F.lit(False))),
        )
        .withColumn("_starts", F.sort_array(F.transform("_starts", lambda x: F.pmod(x, F.col("_room")))))
        .withColumn("_new", F.transform("_starts", lambda p, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get("_starts", i + 1) - p, F.lit(WINDOW)))))
        .withColumn("n_repeat_words", F.aggregate("_new", F.lit(0).cast("long"), lambda a, b: a + b))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *more)
    )


def with_grams(docs: DataFrame) -> DataFrame:
    """Add ``_grams``, the buckets of all single tokens and pairs of tokens in lower case."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN), F.lit(0))
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    return docs.withColumn("_tokens", F.transform(tokens, lambda t: F.xxhash64(t))).withColumn(
        "_grams", F.transform(F.concat("_tokens", _pairs(F.col("_tokens"), 2)), bucket)
    ).drop("_tokens")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log of its share in ``trusted`` texts over its share in all ``docs``.

    Trusted counts are mixed with ``PRIOR`` n-grams that follow the raw corpus, so a bucket
    about which trusted texts say little stays near 0.  Without trusted texts all ratios are 0.
    """
    def shares(texts: DataFrame) -> tuple[dict[int, int], int]:
        # explode() would add a filter on the array, which Spark moves below it and computes anew for every element.
        found = with_grams(texts.select("text")).select(F.explode_outer("_grams").alias("gram")).groupBy("gram").count()
        counts = {r["gram"]: r["count"] for r in found.collect() if r["gram"] is not None}  # one row for each bucket at most
        return counts, sum(counts.values())

    (good, n_good), (raw, n_raw) = shares(trusted), shares(docs)
    ratio = lambda b: (good.get(b, 0) * n_raw / raw[b] + PRIOR) / (n_good + PRIOR) if b in raw else 1.0
    return [math.log(ratio(b)) for b in range(BUCKETS)]


def apply_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Counts, score and verdict for each document.

    ``docs`` and ``trusted`` have doc_id and text.  ``base_failed`` holds for texts of under 20 words
    (null and empty ones too) or with over 30% repeated words.  ``kept`` is false for those and for
    scores below ``least_score``.  Repeated rows are judged one by one, alike.
    """
    ratios = F.split(F.lit(" ".join(f"{x:.5f}" for x in log_ratios(docs, trusted))), " ").cast("array<double>")
    total = F.aggregate("_grams", F.lit(0.0), lambda a, g: a + F.get(ratios, g))
    texts = with_grams(docs.select("doc_id", "text")).withColumn("score", F.when(F.size("_grams") > 0, total / F.size("_grams")).otherwise(0.0))
    counts = measure(texts, "score")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    verdicts = counts.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
    return stored(verdicts, "rule_verdicts")  # so that a filter on the verdict reads them and computes nothing anew


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules over all documents; those labelled as good are the trusted texts."""
    docs = read(spark, base_dir, "documents")
    return apply_rules(docs, trusted_texts(docs, read(spark, base_dir, "labels")))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents labelled as good quality; an id labelled twice counts with its lower label.

    The ids are broadcast in slices of bounded size, so the texts are never shuffled.
    """
    good = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = stored(good.where("quality = 1").select("doc_id"), "trusted_ids")
    slices = max(1, math.ceil(good.count() / TRUSTED_AT_ONCE))
    within = lambda k: good.where(F.pmod(F.xxhash64("doc_id"), F.lit(slices)) == k)
    texts = docs.select("doc_id", "text")
    return reduce(DataFrame.union, [texts.join(F.broadcast(within(k)), "doc_id", "left_semi") for k in range(slices)])
