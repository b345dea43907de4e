"""Shop and category attributes parsed from their names, with dense integer codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions.text import first_matching_rule, first_token, split_type_subtype

# Mall-type keywords of the shop names, checked in this order; the first hit wins.
SHOP_TYPE_RULES = [
    (("МТРЦ",), "МТРЦ"),
    (("ТЦ", "ТРЦ"), "ТЦ"),
    (("ТК",), "ТК"),
    (("ТРК",), "ТРК"),
]
UNKNOWN_SHOP_TYPE = "UNKNOWN"


def dense_code(df: DataFrame, col: str, code_col: str) -> DataFrame:
    """0-based rank of ``col`` among its distinct values in code-point order.

    Meant for small dimension tables: the ranking window has no partition key.
    """
    levels = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = levels.withColumn(code_col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int"))
    return df.join(F.broadcast(ranked), col, "left")


def shop_attributes(shops: DataFrame) -> DataFrame:
    """shop_id, shop_city (first space-separated token), shop_type and their codes."""
    out = shops.select(
        "shop_id",
        first_token(F.col("shop_name")).alias("shop_city"),
        first_matching_rule(F.col("shop_name"), SHOP_TYPE_RULES, UNKNOWN_SHOP_TYPE).alias("shop_type"),
    )
    out = dense_code(out, "shop_city", "shop_city_code")
    out = dense_code(out, "shop_type", "shop_type_code")
    return out.select("shop_id", "shop_city", "shop_type", "shop_city_code", "shop_type_code")


def category_attributes(categories: DataFrame) -> DataFrame:
    """item_category_id, type and subtype split from the name, and their codes."""
    type_, subtype = split_type_subtype(F.col("item_category_name"))
    out = categories.select("item_category_id", type_.alias("type"), subtype.alias("subtype"))
    out = dense_code(out, "type", "type_code")
    out = dense_code(out, "subtype", "subtype_code")
    return out.select("item_category_id", "type", "subtype", "type_code", "subtype_code")
