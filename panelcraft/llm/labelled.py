"""A bounded sample of labelled documents, small enough to send to every executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model is fitted on.  Ids and labels of so many take under 1 MB.
MOST_LABELLED = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED) -> DataFrame:
    """``docs`` that have a label, with its value as an int column named ``_label``.

    Of more than ``most`` labelled ids, those with the smallest hashes are taken, so reruns
    agree.  Rows with a null id or label are left out; an id labelled twice counts with
    its lower label.
    """
    named = labels.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("_label")).dropna()
    sample = named.groupBy("_labelled").agg(F.min("_label").alias("_label")).orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)
    return docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled")).drop("_labelled")
