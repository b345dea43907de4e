"""Data-quality and lifecycle reports over the raw sales feed.

* ``repeated_sale_rows``  per period: rows, distinct rows and exact repeats,
  the size of the double-counting risk before any rollup
* ``item_lifecycle``      per sold item: first and last period with a row,
  active periods, net units and the share sold in its first three periods
* ``shop_activity_span``  per listed shop: first and last active period and
  active periods; shops that never sold keep NULL periods and 0
* ``item_price_changes``  per item and priced period: mean price and its change
  from the item's previous priced period, the raw input of price-trend features
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.operators.panel import ITEM, PERIOD, SHOP, pair_period_totals
from panelcraft.sources.tables import SCHEMAS, read_table

LAUNCH_PERIODS = 3


def repeated_sale_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period: all rows, distinct rows, and rows that repeat an earlier one exactly."""
    daily = read_table(spark, base_dir, "daily_sales")
    cols = [f.name for f in SCHEMAS["daily_sales"].fields]
    copies = daily.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(PERIOD).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.col("_copies") - 1).alias("n_repeats"),
    )


def item_lifecycle(spark: SparkSession, base_dir: str, launch_periods: int = LAUNCH_PERIODS) -> DataFrame:
    """Per item with a sales row: its active span, net units and early-sales share.

    Built from per (period, shop, item) totals, so a hot item is pre-aggregated
    map-side; the share is NULL when the item's net units are 0.
    """
    per_period = pair_period_totals(read_table(spark, base_dir, "daily_sales")).groupBy(ITEM, PERIOD).agg(
        F.sum("cnt_raw").alias("units")
    )
    spans = per_period.groupBy(ITEM).agg(
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count(F.lit(1)).alias("active_periods"),
        F.sum("units").alias("net_units"),
    )
    early = per_period.join(spans.select(ITEM, "first_period"), ITEM).where(
        F.col(PERIOD) < F.col("first_period") + launch_periods
    ).groupBy(ITEM).agg(F.sum("units").alias("_early"))
    return spans.join(early, ITEM, "left").select(
        ITEM, "first_period", "last_period", "active_periods", "net_units",
        F.try_divide(F.col("_early"), F.when(F.col("net_units") != 0, F.col("net_units"))).alias("launch_share"),
    )


def shop_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed shop: first and last period with a sales row and active periods."""
    daily = read_table(spark, base_dir, "daily_sales")
    active = daily.select(SHOP, PERIOD).distinct().groupBy(SHOP).agg(
        F.min(PERIOD).alias("first_period"), F.max(PERIOD).alias("last_period"),
        F.count(F.lit(1)).alias("active_periods"),
    )
    shops = read_table(spark, base_dir, "shops").select(SHOP)
    return shops.join(active, SHOP, "left").select(
        SHOP, "first_period", "last_period", F.coalesce(F.col("active_periods"), F.lit(0)).alias("active_periods")
    )


def item_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and period with a priced row: the mean price over all its rows
    (every shop), the item's previous priced period and price, and the change.

    Periods whose rows all lack a price are skipped, so the previous period is
    the last one with a price, not necessarily the period before.  The relative
    change is NULL when the previous price is 0.  Rows are reduced to one per
    (item, period) map-side before the shuffle, so the window over an item never
    holds more rows than there are periods, however hot the item.
    """
    daily = read_table(spark, base_dir, "daily_sales")
    priced = daily.groupBy(ITEM, PERIOD).agg(F.avg("item_price").alias("mean_price")).where(
        F.col("mean_price").isNotNull()
    )
    w = Window.partitionBy(ITEM).orderBy(PERIOD)
    lagged = priced.select(
        ITEM, PERIOD, "mean_price",
        F.lag(PERIOD).over(w).alias("previous_period"),
        F.lag("mean_price").over(w).alias("previous_price"),
    )
    prev_price = F.col("previous_price")
    change = F.col("mean_price") - prev_price
    return lagged.withColumn("price_change", change).withColumn(
        "relative_change", F.try_divide(change, F.when(prev_price != 0, prev_price))
    )


# ---- DuckDB statements for the tests ---------------------------------

REPEATED_SALE_ROWS_SQL = """
WITH c AS (SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, COUNT(*) AS k
           FROM daily_sales GROUP BY ALL)
SELECT date_block_num, SUM(k) AS n_rows, COUNT(*) AS n_distinct_rows, SUM(k - 1) AS n_repeats
FROM c GROUP BY date_block_num
"""

ITEM_LIFECYCLE_SQL = """
WITH pp AS (SELECT item_id, date_block_num, SUM(COALESCE(item_cnt_day, 0)) AS units FROM daily_sales GROUP BY ALL),
s AS (SELECT item_id, MIN(date_block_num) AS first_period, MAX(date_block_num) AS last_period,
             COUNT(*) AS active_periods, SUM(units) AS net_units FROM pp GROUP BY item_id)
SELECT s.item_id, s.first_period, s.last_period, s.active_periods, s.net_units,
       (SELECT SUM(units) FROM pp WHERE pp.item_id = s.item_id AND pp.date_block_num < s.first_period + 3)
         / NULLIF(s.net_units, 0) AS launch_share
FROM s
"""

SHOP_ACTIVITY_SPAN_SQL = """
WITH a AS (SELECT shop_id, MIN(date_block_num) AS f, MAX(date_block_num) AS l, COUNT(DISTINCT date_block_num) AS n
           FROM daily_sales GROUP BY shop_id)
SELECT s.shop_id, a.f AS first_period, a.l AS last_period, COALESCE(a.n, 0) AS active_periods
FROM shops s LEFT JOIN a ON a.shop_id = s.shop_id
"""

ITEM_PRICE_CHANGES_SQL = """
WITH m AS (SELECT item_id, date_block_num, AVG(item_price) AS mean_price
           FROM daily_sales GROUP BY item_id, date_block_num HAVING COUNT(item_price) > 0),
p AS (SELECT m.*, (SELECT MAX(q.date_block_num) FROM m q
                   WHERE q.item_id = m.item_id AND q.date_block_num < m.date_block_num) AS previous_period
      FROM m)
SELECT p.item_id, p.date_block_num, p.mean_price, p.previous_period, q.mean_price AS previous_price,
       p.mean_price - q.mean_price AS price_change,
       (p.mean_price - q.mean_price) / NULLIF(q.mean_price, 0) AS relative_change
FROM p LEFT JOIN m q ON q.item_id = p.item_id AND q.date_block_num = p.previous_period
"""
