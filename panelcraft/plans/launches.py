"""Sales expected of items without history, from how earlier items sold in their first month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.numeric import clip
from panelcraft.operators.panel import CLIP_HI, CLIP_LO, ITEM, KEYS, PERIOD, SHOP, TARGET, SalesPanel, SalesTables, expand_by_period, load_sales_tables
from panelcraft.plans.sales_panel import PANEL_CTE
from panelcraft.session import materialize

CATEGORY = "item_category_id"


def item_categories(tables: SalesTables) -> DataFrame:
    """One category for each item; the smallest where the catalogue lists an item twice."""
    return tables.products.groupBy(ITEM).agg(F.min(CATEGORY).alias(CATEGORY))


def launch_sales(tables: SalesTables) -> DataFrame:
    """Each item's first month in every shop open then, with the clipped count of units.

    Items sold in the first period of all may be older and are left out.  Only the launch months are
    expanded to all shops, not the whole history.
    """
    panel = SalesPanel(tables)
    totals = panel.totals
    first = totals.groupBy(ITEM).agg(F.min(PERIOD).alias(PERIOD)).where(F.col(PERIOD) > 0)
    shops = totals.select(PERIOD, SHOP).distinct()
    rows = expand_by_period(first, shops, panel.n, panel.max_broadcast_rows).select(*KEYS)
    count = clip(F.coalesce("cnt_raw", F.lit(0.0)), CLIP_LO, CLIP_HI)
    return rows.join(totals.select(*KEYS, "cnt_raw"), KEYS, "left").select(*KEYS, count.alias(TARGET))


def new_item_launch_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's sales of requested items that never sold.

    The mean launch of the item's category in the same shop counts; where there is none, that of
    the category in any shop, then that of all launches.  ``basis`` says which one.
    """
    tables = load_sales_tables(spark, base_dir)
    categories = item_categories(tables)
    launches = launch_sales(tables).join(categories, ITEM, "left")
    # Units and launches by shop and category; the wider means are sums over these few rows.
    cells = materialize(launches.groupBy(SHOP, CATEGORY).agg(F.sum(TARGET).alias("units"), F.count("*").alias("launches")))
    total = F.sum("launches").alias("launches"), F.sum("units").alias("units")
    by_category = cells.groupBy(CATEGORY).agg(*total)
    n_all, units_all = cells.agg(*total).first()

    unsold = tables.requests.join(tables.daily.select(ITEM).distinct(), ITEM, "left_anti").join(categories, ITEM, "left")
    levels = {"shop_category": (cells, [SHOP, CATEGORY]), "category": (by_category, [CATEGORY])}
    for level, (means, keys) in levels.items():
        unsold = unsold.join(means.select(*keys, F.struct(F.lit(level).alias("basis"), "units", "launches").alias(level)), keys, "left")
    every = F.struct(F.lit("all").alias("basis"), F.lit(units_all).cast("double").alias("units"), F.lit(n_all).cast("long").alias("launches"))
    found = F.coalesce(*levels, F.when(F.lit(bool(n_all)), every))
    return unsold.select(
        "ID", SHOP, ITEM,
        (found["units"] / found["launches"]).alias("expected_cnt"),
        found["basis"].alias("basis"),
        F.coalesce(found["launches"], F.lit(0)).cast("long").alias("n_launches"),
    )


# ---- DuckDB statements for the tests ---------------------------------

NEW_ITEM_LAUNCH_FORECAST_SQL = "WITH" + PANEL_CTE + """,
first AS (SELECT item_id, MIN(date_block_num) AS date_block_num FROM daily_sales GROUP BY item_id HAVING MIN(date_block_num) > 0),
cat AS (SELECT item_id, MIN(item_category_id) AS c FROM products GROUP BY item_id),
launch AS (SELECT d.shop_id, cat.c, d.item_cnt_month AS n FROM dense d JOIN first USING (item_id, date_block_num) LEFT JOIN cat USING (item_id)),
r AS (SELECT q."ID", q.shop_id, q.item_id, cat.c FROM forecast_requests q LEFT JOIN cat USING (item_id)
      WHERE q.item_id NOT IN (SELECT item_id FROM daily_sales WHERE item_id IS NOT NULL)),
sc AS (SELECT shop_id, c, AVG(n) AS m, COUNT(*) AS k FROM launch WHERE c IS NOT NULL GROUP BY shop_id, c),
ca AS (SELECT c, AVG(n) AS m, COUNT(*) AS k FROM launch WHERE c IS NOT NULL GROUP BY c),
al AS (SELECT AVG(n) AS m, COUNT(*) AS k FROM launch)
SELECT r."ID", r.shop_id, r.item_id, COALESCE(sc.m, ca.m, al.m) AS expected_cnt,
       CASE WHEN sc.k > 0 THEN 'shop_category' WHEN ca.k > 0 THEN 'category' WHEN al.k > 0 THEN 'all' END AS basis,
       COALESCE(sc.k, ca.k, al.k) AS n_launches
FROM r LEFT JOIN sc ON sc.shop_id = r.shop_id AND sc.c = r.c LEFT JOIN ca ON ca.c = r.c, al
"""
