"""How monthly sales respond to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.panel import ITEM, PERIOD
from panelcraft.plans.sales_ingest import CLEAN_CTE, clean_daily
from panelcraft.sources.tables import read_table

MIN_PERIODS = 3
#: Slopes nearer to 0 than this are rounding errors.
NEGLIGIBLE = 1e-9


def item_price_response(spark: SparkSession, base_dir: str, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Price elasticity of each item: the per cent by which monthly units change for one per cent of price.

    It is the slope of the least-squares line of ln(units) on ln(price), each month weighing the
    same.  A month's price is the median of its rows, the smaller middle value of an even number.
    Months without positive units and price are left out, then items with fewer than
    ``min_periods`` months or a single price.  Rows are reduced to counts per price
    before the shuffle, so a hot item costs no more than its different prices.
    """
    kept, _ = clean_daily(read_table(spark, base_dir, "daily_sales"), read_table(spark, base_dir, "products"))
    months = kept.groupBy(ITEM, PERIOD).agg(
        F.sum("item_cnt_day").alias("units"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY item_price)").alias("price"),
    ).where("units > 0 AND price > 0")
    slope = F.regr_slope(F.ln("units"), F.ln("price"))
    items = months.groupBy(ITEM).agg(
        F.count("*").cast("int").alias("n_periods"), F.min("price").alias("min_price"), F.max("price").alias("max_price"), slope.alias("elasticity")
    )
    return items.where((F.col("n_periods") >= min_periods) & (F.col("min_price") < F.col("max_price"))).withColumn(
        "elasticity", F.when(F.abs("elasticity") <= NEGLIGIBLE, 0.0).otherwise(F.col("elasticity"))
    )


# ---- DuckDB statement for the tests ----------------------------------

ITEM_PRICE_RESPONSE_SQL = "WITH" + CLEAN_CTE + """
, ranked AS (SELECT item_id, date_block_num, item_price, item_cnt_day,
                    ROW_NUMBER() OVER (PARTITION BY item_id, date_block_num ORDER BY item_price) AS i,
                    COUNT(*) OVER (PARTITION BY item_id, date_block_num) AS n FROM kept),
months AS (SELECT item_id, LN(SUM(item_cnt_day)) AS y, ANY_VALUE(item_price) FILTER (WHERE i = (n + 1) // 2) AS price
           FROM ranked GROUP BY item_id, date_block_num
           HAVING SUM(item_cnt_day) > 0 AND ANY_VALUE(item_price) FILTER (WHERE i = (n + 1) // 2) > 0),
centred AS (SELECT *, y - AVG(y) OVER (PARTITION BY item_id) AS dy, LN(price) - AVG(LN(price)) OVER (PARTITION BY item_id) AS dx FROM months)
SELECT item_id, CAST(COUNT(*) AS INTEGER) AS n_periods, MIN(price) AS min_price, MAX(price) AS max_price,
       CASE WHEN ABS(SUM(dx * dy) / SUM(dx * dx)) <= 1e-9 THEN 0 ELSE SUM(dx * dy) / SUM(dx * dx) END AS elasticity
FROM centred GROUP BY item_id HAVING COUNT(*) >= 3 AND MIN(price) < MAX(price)
"""
