"""Column profiles and whole-column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.session import materialize, shuffle_partitions


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, row count, non-NULL count, has-gaps flag, exact distinct count.

    One aggregation pass computes every count for every column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_nd{i}"))
    row = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"_nn{i}").alias("n_non_null"),
            F.col(f"_nd{i}").alias("n_distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.col("_n").alias("n_rows"), F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table_name).alias("table_name"),
        "_e.column_name",
        "_e.data_type",
        "n_rows",
        "_e.n_non_null",
        (F.col("_e.n_non_null") < F.col("n_rows")).alias("has_gaps"),
        "_e.n_distinct",
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of the non-NULL values of one column, None without any.

    Distinct values with their counts are range-partitioned.  The partitions' row counts
    tell which of them hold the middle rows, and only those are sorted.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("double").alias("value")).count()
    ranged = materialize(counts.repartitionByRange(shuffle_partitions(df.sparkSession), "value")).withColumn("_pid", F.spark_partition_id())
    sizes = sorted((r["_pid"], r["n"]) for r in ranged.groupBy("_pid").agg(F.sum("count").alias("n")).collect())
    total = sum(n for _, n in sizes)
    middle, before = [], 0
    for pid, n in sizes:
        for position in ((total - 1) // 2, total // 2):
            if before <= position < before + n:
                upto = F.sum("count").over(Window.partitionBy("_pid").orderBy("value"))
                found = ranged.where(F.col("_pid") == pid).withColumn("_upto", upto).where(F.col("_upto") > position - before)
                middle.append(found.agg(F.min("value")).first()[0])
        before += n
    return sum(middle) / 2 if middle else None


def numeric_stats(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """n, mean, exact median, max and population standard deviation of one column.

    No task holds all distinct values; the median is found when this is called.
    """
    c = F.col(column)
    return df.where(c.isNotNull()).agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.lit(exact_median(df, column)).cast("double").alias("median"),
        F.max(c).cast("double").alias("max"),
        F.stddev_pop(c).alias("std_pop"),
    ).select(F.lit(label or column).alias("column_name"), "*")
