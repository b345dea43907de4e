"""CSV export and re-import of the shop and category dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelcraft.session import scratch_path
from panelcraft.sources.csv_io import read_csv, write_csv
from panelcraft.sources.tables import read_table

ID_NAME_SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
DIMENSIONS = {"shops": ("shop_id", "shop_name"), "categories": ("item_category_id", "item_category_name")}


def export_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write (id, name) as headed CSV and read it back under a declared schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, ID_NAME_SCHEMA)


def dimension_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shops and categories after a CSV write and read, tagged by source table."""
    out_dir = out_dir or scratch_path(spark, "dimension_csv")
    parts = []
    for table, (id_col, name_col) in DIMENSIONS.items():
        src = read_table(spark, base_dir, table).select(F.col(id_col).alias("id"), F.col(name_col).alias("name"))
        back = export_and_reload(src, f"{out_dir}/{table}")
        parts.append(back.select(F.lit(table).alias("source"), "id", "name"))
    return reduce(DataFrame.unionByName, parts)


DIMENSION_CSV_ROUNDTRIP_SQL = """
SELECT 'shops' AS source, shop_id AS id, shop_name AS name FROM shops
UNION ALL SELECT 'categories', item_category_id, item_category_name FROM categories
"""
