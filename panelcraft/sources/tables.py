"""Declared schemas of the raw feeds and a reader that applies them.

Schemas are declared rather than inferred so that a file with a drifted type
fails loudly at the scan instead of silently changing downstream results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "daily_sales": _schema(
        ("date", S), ("date_block_num", I), ("shop_id", I), ("item_id", L),
        ("item_price", D), ("item_cnt_day", D),
    ),
    "products": _schema(("item_id", L), ("item_name", S), ("item_category_id", I)),
    "categories": _schema(("item_category_id", I), ("item_category_name", S)),
    "shops": _schema(("shop_id", I), ("shop_name", S)),
    "forecast_requests": _schema(("ID", L), ("shop_id", I), ("item_id", L)),
    "passengers_labelled": _schema(
        ("PassengerId", L), ("Survived", I), ("Pclass", I), ("Name", S), ("Sex", S),
        ("Age", D), ("SibSp", I), ("Parch", I), ("Ticket", S), ("Fare", D),
        ("Cabin", S), ("Embarked", S),
    ),
    "passengers_unlabelled": _schema(
        ("PassengerId", L), ("Pclass", I), ("Name", S), ("Sex", S), ("Age", D),
        ("SibSp", I), ("Parch", I), ("Ticket", S), ("Fare", D), ("Cabin", S),
        ("Embarked", S),
    ),
    "companies": _schema(("id", L), ("company_id", L), ("company_name", S)),
    "company_directory": _schema(("entry_id", L), ("tmp", S), ("company_name", S)),
    "buildings": _schema(("building_id", L), ("PID", L), ("FD_VALUE", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
