"""Profiles of the raw tables: per-column counts and whole-column statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from panelcraft.operators.passengers import load_passengers, stack
from panelcraft.operators.profile import column_profile as profile_table
from panelcraft.operators.profile import numeric_stats
from panelcraft.sources.tables import read_table

PROFILED_TABLES = ["daily_sales", "passengers_labelled", "passengers_unlabelled", "buildings"]


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-NULL count, gaps and exact distinct count of every column."""
    parts = [profile_table(read_table(spark, base_dir, t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def numeric_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, exact median, max and population deviation of prices, counts, ages and fares."""
    daily = read_table(spark, base_dir, "daily_sales")
    people = stack(*load_passengers(spark, base_dir))
    parts = [
        numeric_stats(daily, "item_price"),
        numeric_stats(daily, "item_cnt_day"),
        numeric_stats(people, "Age"),
        numeric_stats(people, "Fare"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---- DuckDB statements for the tests ---------------------------------

_PROFILE_COLUMNS = {
    "daily_sales": [("date", "string"), ("date_block_num", "int"), ("shop_id", "int"), ("item_id", "bigint"),
                    ("item_price", "double"), ("item_cnt_day", "double")],
    "passengers_labelled": [("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
                            ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
                            ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string")],
    "passengers_unlabelled": [("PassengerId", "bigint"), ("Pclass", "int"), ("Name", "string"), ("Sex", "string"),
                              ("Age", "double"), ("SibSp", "int"), ("Parch", "int"), ("Ticket", "string"),
                              ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string")],
    "buildings": [("building_id", "bigint"), ("PID", "bigint"), ("FD_VALUE", "string")],
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, COUNT(*) AS n_rows, "
    f"COUNT(\"{c}\") AS n_non_null, COUNT(\"{c}\") < COUNT(*) AS has_gaps, COUNT(DISTINCT \"{c}\") AS n_distinct FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items()
    for c, ty in cols
)

NUMERIC_COLUMN_STATS_SQL = """
WITH p AS (SELECT "Age", "Fare" FROM passengers_labelled UNION ALL SELECT "Age", "Fare" FROM passengers_unlabelled)
SELECT 'item_price' AS column_name, COUNT(item_price) AS n, AVG(item_price) AS mean, MEDIAN(item_price) AS median,
       MAX(item_price) AS max, STDDEV_POP(item_price) AS std_pop FROM daily_sales
UNION ALL SELECT 'item_cnt_day', COUNT(item_cnt_day), AVG(item_cnt_day), MEDIAN(item_cnt_day), MAX(item_cnt_day), STDDEV_POP(item_cnt_day) FROM daily_sales
UNION ALL SELECT 'Age', COUNT("Age"), AVG("Age"), MEDIAN("Age"), MAX("Age"), STDDEV_POP("Age") FROM p
UNION ALL SELECT 'Fare', COUNT("Fare"), AVG("Fare"), MEDIAN("Fare"), MAX("Fare"), STDDEV_POP("Fare") FROM p
"""
