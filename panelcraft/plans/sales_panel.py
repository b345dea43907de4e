"""Jobs over the monthly sales panel: grid, dense counts, lags, group means, trends.

Every job takes the Spark session and the folder holding the source tables and
returns a lazy DataFrame (the panel itself is checkpointed once on the way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.operators import dimensions
from panelcraft.operators.panel import (
    GROUP_MEANS,
    ITEM,
    KEYS,
    PERIOD,
    SHOP,
    TARGET,
    TARGET_LAGS,
    SalesPanel,
    calendar_columns,
    first_seen_columns,
    group_mean_lag_columns,
    item_recent_activity,
    item_sales_trend_column,
    lag_by_period,
    load_sales_tables,
    pair_sales_trend_column,
    past_only_item_sales_trend_column,
    periods_since_last_nonzero_column,
    periods_since_last_sale_column,
    price_trend_column,
    target_lag_columns,
)
from panelcraft.sources.tables import read_table

HISTORY_PERIODS = 34
WARMUP_LAST = 11
VALID_PERIOD = 33
DORMANT_FIRST, DORMANT_LAST = 28, 33


def _panel(spark: SparkSession, base_dir: str, prices: bool = False) -> SalesPanel:
    return SalesPanel(load_sales_tables(spark, base_dir), prices=prices)


def period_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every shop active in a period crossed with every item sold in it."""
    return _panel(spark, base_dir).grid()


def dense_monthly_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid rows with the pair's monthly count, 0 when absent, clipped to [0, 20]."""
    return _panel(spark, base_dir).dense().select(*KEYS, TARGET)


def panel_with_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense panel plus the forecast requests as period-34 rows with count 0."""
    return _panel(spark, base_dir).panel.select(*KEYS, TARGET, "ID")


def target_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pair's clipped count exactly 1, 2, 3, 6 and 12 periods earlier."""
    return _panel(spark, base_dir).panel.select(*KEYS, *target_lag_columns())


def training_split(panel_with_lags: DataFrame, warmup_last: int = WARMUP_LAST,
                   valid_period: int = VALID_PERIOD, lags=TARGET_LAGS) -> DataFrame:
    """Drop warm-up periods (after the lags are taken), zero-fill lags, label splits."""
    lag_cols = [f"{TARGET}_lag_{k}" for k in lags]
    split = (
        F.when(F.col(PERIOD) < valid_period, "train")
        .when(F.col(PERIOD) == valid_period, "valid")
        .otherwise("score")
    )
    return (
        panel_with_lags.where(F.col(PERIOD) > warmup_last)
        .na.fill(0.0, subset=lag_cols)
        .withColumn("split", split)
    )


def training_panel_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed, zero-filled target-lag panel labelled train / valid / score."""
    lagged = _panel(spark, base_dir).panel.select(*KEYS, "ID", TARGET, *target_lag_columns())
    out = training_split(lagged)
    return out.select(*KEYS, "ID", TARGET, "split", *[f"{TARGET}_lag_{k}" for k in TARGET_LAGS])


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month of year and days in month for each history period and the horizon."""
    periods = read_table(spark, base_dir, "daily_sales").select(PERIOD).distinct()
    horizon = spark.range(1).select(F.lit(34).cast("int").alias(PERIOD))
    return periods.unionByName(horizon).distinct().select(PERIOD, *calendar_columns())


def first_seen_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods since the pair's and the item's first panel row."""
    return _panel(spark, base_dir).panel.select(*KEYS, *first_seen_columns())


def periods_since_last_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap to the pair's previous panel row once the pair has first sold, else -1."""
    return _panel(spark, base_dir).panel.select(*KEYS, periods_since_last_sale_column())


def periods_since_last_nonzero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap to the pair's latest earlier non-zero month, else -1."""
    return _panel(spark, base_dir).panel.select(*KEYS, periods_since_last_nonzero_column())


def lagged_group_means(spark: SparkSession, base_dir: str, stems: list[str]) -> DataFrame:
    """Lagged per-period group means, attached through the pair's own earlier rows."""
    sp = _panel(spark, base_dir)
    df = sp.with_group_means(sp.attached, stems)
    return df.select(*KEYS, *group_mean_lag_columns(stems))


def lagged_market_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged mean count over all pairs and over the pair's category type."""
    return lagged_group_means(spark, base_dir, ["date", "date_type"])


def lagged_item_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged mean count of the item across shops."""
    return lagged_group_means(spark, base_dir, ["date_item"])


def lagged_shop_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged mean count of the shop across items."""
    return lagged_group_means(spark, base_dir, ["date_shop"])


def lagged_category_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged mean count of the item's category, overall and within the shop."""
    return lagged_group_means(spark, base_dir, ["date_cat", "date_cat_shop"])


def lagged_city_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged mean count of the shop's city, overall and for the item."""
    return lagged_group_means(spark, base_dir, ["date_city", "date_item_city"])


def lagged_shoptype_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged mean count of the shop's mall type, overall and for the item."""
    return lagged_group_means(spark, base_dir, ["date_shoptype", "date_item_shoptype"])


def price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item's recent monthly mean price relative to its all-time mean price."""
    return _panel(spark, base_dir, prices=True).panel.select(*KEYS, price_trend_column())


def item_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item's recent mean monthly count relative to its all-time mean count."""
    return _panel(spark, base_dir).panel.select(*KEYS, item_sales_trend_column())


def pair_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair's recent count relative to the pair's all-time mean count."""
    return _panel(spark, base_dir).panel.select(*KEYS, pair_sales_trend_column())


def past_only_item_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item sales trend whose baseline only uses periods before the row's own."""
    return _panel(spark, base_dir).panel.select(*KEYS, past_only_item_sales_trend_column())


ALL_STEMS = list(GROUP_MEANS)


def build_feature_panel(sp: SalesPanel, stems: list[str] | None = None,
                        with_last_sale: bool = True, past_only: bool = False, ahead: int = 1) -> DataFrame:
    """Full feature panel: target lags, lagged group means, three trends,
    first-seen, periods since last sale, calendar and dimension codes.

    With ``past_only`` the trends' baselines leave out the row's own period and later
    ones, so that nothing in a row was unknown before its period.  With ``ahead`` above 1 as
    well, nothing in it was unknown that many months before.
    """
    stems = ALL_STEMS if stems is None else stems
    df = sp.with_group_means(sp.attached, stems)
    cols = [
        *KEYS, "ID", TARGET, "item_category_id", "type_code", "subtype_code",
        "shop_city_code", "shop_type_code",
        *target_lag_columns(ahead=ahead),
        *group_mean_lag_columns(stems, ahead=ahead),
        price_trend_column(past_only=past_only, ahead=ahead),
        item_sales_trend_column(past_only=past_only, ahead=ahead),
        pair_sales_trend_column(past_only=past_only, ahead=ahead),
        *first_seen_columns(ahead),
        *calendar_columns(),
    ]
    if with_last_sale:
        cols.append(periods_since_last_sale_column(ahead))
    return df.select(*cols)


def sales_feature_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole month x shop x item feature panel, history and horizon."""
    return build_feature_panel(_panel(spark, base_dir, prices=True))


def forecast_naive_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per history period after the first: error of the "same as last month"
    forecast, beside the error of forecasting 0 everywhere.

    Every grid pair is forecast with its own clipped count one period earlier
    (0 when the pair was not on that period's grid).  These are the two floors
    any sales model has to beat.  The lag runs inside the item-partitioned dense
    panel; only per-period partial sums are shuffled.
    """
    dense = _panel(spark, base_dir).dense()
    forecast = F.coalesce(lag_by_period(TARGET, 1), F.lit(0.0))
    err = dense.select(PERIOD, TARGET, (F.col(TARGET) - forecast).alias("_e"))
    per_period = err.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(TARGET).alias("mean_count"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("naive_rmse"),
        F.avg(F.abs("_e")).alias("naive_mae"),
        F.sqrt(F.avg(F.col(TARGET) * F.col(TARGET))).alias("zero_rmse"),
    )
    # One row per period at this point, so a global window is a handful of rows.
    first = F.min(PERIOD).over(Window.partitionBy())
    return per_period.withColumn("_first", first).where(F.col(PERIOD) > F.col("_first")).drop("_first")


def dormant_request_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose item sold once but netted zero in each of periods 28-33."""
    sp = _panel(spark, base_dir)
    flags = item_recent_activity(sp.totals, DORMANT_FIRST, DORMANT_LAST).select(ITEM, "dormant")
    return sp.t.requests.join(flags, ITEM, "left").select(
        "ID", F.coalesce(F.col("dormant"), F.lit(False)).alias("dormant")
    )


def shop_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and mall type parsed from each shop name, with dense codes."""
    return dimensions.shop_attributes(read_table(spark, base_dir, "shops"))


def category_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and subtype split from each category name, with dense codes."""
    return dimensions.category_attributes(read_table(spark, base_dir, "categories"))


def period_pivot(daily: DataFrame, key: str, periods: int = HISTORY_PERIODS) -> DataFrame:
    """Wide table: one column per period (named by its number) of unclipped net units."""
    units = F.sum(F.coalesce(F.col("item_cnt_day"), F.lit(0.0)))
    wide = daily.groupBy(key).pivot(PERIOD, list(range(periods))).agg(units)
    names = [str(p) for p in range(periods)]
    return wide.na.fill(0.0, subset=names).select(key, *[F.col(n).cast("double").alias(n) for n in names])


def item_period_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's total units per history period, one column per period."""
    return period_pivot(read_table(spark, base_dir, "daily_sales"), ITEM)


def shop_period_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop's total units per history period, one column per period."""
    return period_pivot(read_table(spark, base_dir, "daily_sales"), SHOP)


def approx_grid_size(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Sketch-based estimate of active shops, sold items and grid rows per period."""
    daily = read_table(spark, base_dir, "daily_sales")
    per = daily.groupBy(PERIOD).agg(
        F.approx_count_distinct(SHOP, rsd).cast("double").alias("approx_shops"),
        F.approx_count_distinct(ITEM, rsd).cast("double").alias("approx_items"),
    )
    return per.withColumn("approx_grid_rows", F.col("approx_shops") * F.col("approx_items"))


def approx_item_price_quartiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Mergeable-sketch quartiles of each item's unit price (rank error <= n / accuracy)."""
    daily = read_table(spark, base_dir, "daily_sales").where(F.col("item_price").isNotNull())
    q = F.percentile_approx("item_price", [0.25, 0.5, 0.75], accuracy)
    return daily.groupBy(ITEM).agg(q.alias("_q")).select(
        ITEM,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


# ---- DuckDB statements over the raw tables, written independently of the
# Spark plans above (self-joins per lag instead of RANGE windows), used by the
# tests as an exact cross-check.

PANEL_CTE = """
shops_p AS (SELECT DISTINCT date_block_num, shop_id FROM daily_sales),
items_p AS (SELECT DISTINCT date_block_num, item_id FROM daily_sales),
grid AS (SELECT s.date_block_num, s.shop_id, i.item_id FROM shops_p s JOIN items_p i ON s.date_block_num = i.date_block_num),
sums AS (SELECT date_block_num, shop_id, item_id, SUM(COALESCE(item_cnt_day, 0)) AS c,
                SUM(item_price) AS ps, COUNT(item_price) AS pn
         FROM daily_sales GROUP BY date_block_num, shop_id, item_id),
dense AS (SELECT g.date_block_num, g.shop_id, g.item_id,
                 CAST(CASE WHEN COALESCE(m.c, 0) < 0 THEN 0 WHEN COALESCE(m.c, 0) > 20 THEN 20 ELSE COALESCE(m.c, 0) END AS DOUBLE) AS item_cnt_month,
                 CAST(NULL AS BIGINT) AS "ID"
          FROM grid g LEFT JOIN sums m ON m.date_block_num = g.date_block_num AND m.shop_id = g.shop_id AND m.item_id = g.item_id),
panel AS (SELECT * FROM dense
          UNION ALL
          SELECT 34 AS date_block_num, shop_id, item_id, 0.0 AS item_cnt_month, "ID" FROM forecast_requests)
"""

PERIOD_GRID_SQL = "WITH" + PANEL_CTE + "SELECT date_block_num, shop_id, item_id FROM grid"

DENSE_MONTHLY_PANEL_SQL = "WITH" + PANEL_CTE + "SELECT date_block_num, shop_id, item_id, item_cnt_month FROM dense"

PANEL_WITH_HORIZON_SQL = "WITH" + PANEL_CTE + 'SELECT date_block_num, shop_id, item_id, item_cnt_month, "ID" FROM panel'


def _lag_join_sql(alias: str, k: int) -> str:
    return (
        f"LEFT JOIN panel {alias} ON {alias}.shop_id = p.shop_id AND {alias}.item_id = p.item_id "
        f"AND {alias}.date_block_num = p.date_block_num - {k}"
    )


TARGET_LAGS_SQL = (
    "WITH" + PANEL_CTE
    + "SELECT p.date_block_num, p.shop_id, p.item_id, "
    + ", ".join(f"l{k}.item_cnt_month AS item_cnt_month_lag_{k}" for k in TARGET_LAGS)
    + " FROM panel p "
    + " ".join(_lag_join_sql(f"l{k}", k) for k in TARGET_LAGS)
)

TRAINING_PANEL_SPLIT_SQL = (
    "WITH" + PANEL_CTE + ", lagged AS (" + TARGET_LAGS_SQL.split("WITH" + PANEL_CTE, 1)[1] + ")"
    + ' SELECT l.date_block_num, l.shop_id, l.item_id, p."ID", p.item_cnt_month, '
    + "CASE WHEN l.date_block_num < 33 THEN 'train' WHEN l.date_block_num = 33 THEN 'valid' ELSE 'score' END AS split, "
    + ", ".join(f"COALESCE(item_cnt_month_lag_{k}, 0.0) AS item_cnt_month_lag_{k}" for k in TARGET_LAGS)
    + " FROM lagged l JOIN panel p ON p.date_block_num = l.date_block_num AND p.shop_id = l.shop_id AND p.item_id = l.item_id"
    + " WHERE l.date_block_num > 11"
)

CALENDAR_FEATURES_SQL = """
SELECT date_block_num, CAST(date_block_num % 12 AS INTEGER) AS month,
       CAST([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][date_block_num % 12 + 1] AS INTEGER) AS days
FROM (SELECT DISTINCT date_block_num FROM daily_sales UNION SELECT 34)
"""

FIRST_SEEN_PERIODS_SQL = "WITH" + PANEL_CTE + """
, pf AS (SELECT shop_id, item_id, MIN(date_block_num) AS f FROM panel GROUP BY shop_id, item_id),
  itf AS (SELECT item_id, MIN(date_block_num) AS f FROM panel GROUP BY item_id)
SELECT p.date_block_num, p.shop_id, p.item_id,
       CAST(p.date_block_num - pf.f AS INTEGER) AS item_shop_first_sale,
       CAST(p.date_block_num - itf.f AS INTEGER) AS item_first_sale
FROM panel p JOIN pf ON pf.shop_id = p.shop_id AND pf.item_id = p.item_id JOIN itf ON itf.item_id = p.item_id
"""

PERIODS_SINCE_LAST_SALE_SQL = "WITH" + PANEL_CTE + """
, firsts AS (SELECT shop_id, item_id, MIN(date_block_num) FILTER (WHERE item_cnt_month <> 0) AS fs FROM panel GROUP BY shop_id, item_id)
SELECT p.date_block_num, p.shop_id, p.item_id,
       CAST(CASE WHEN f.fs IS NOT NULL AND p.date_block_num > f.fs
                 THEN p.date_block_num - (SELECT MAX(q.date_block_num) FROM panel q
                                          WHERE q.shop_id = p.shop_id AND q.item_id = p.item_id AND q.date_block_num < p.date_block_num)
                 ELSE -1 END AS INTEGER) AS item_shop_last_sale
FROM panel p JOIN firsts f ON f.shop_id = p.shop_id AND f.item_id = p.item_id
"""

PERIODS_SINCE_LAST_NONZERO_SQL = "WITH" + PANEL_CTE + """
SELECT p.date_block_num, p.shop_id, p.item_id,
       CAST(COALESCE(p.date_block_num - (SELECT MAX(q.date_block_num) FROM panel q
                                         WHERE q.shop_id = p.shop_id AND q.item_id = p.item_id
                                           AND q.date_block_num < p.date_block_num AND q.item_cnt_month <> 0), -1) AS INTEGER)
       AS item_shop_last_nonzero
FROM panel p
"""

# Attribute CTEs for the group-mean statements: category type via products,
# city as the first space-separated token, mall type by ordered keywords.
ATTR_CTE = """
, cat AS (SELECT item_category_id,
                 regexp_replace(split_part(item_category_name, '-', 1), '^\\s+|\\s+$', '', 'g') AS type
          FROM categories),
  shp AS (SELECT shop_id,
                 CASE WHEN strpos(shop_name, ' ') > 0 THEN substr(shop_name, 1, strpos(shop_name, ' ') - 1) ELSE shop_name END AS shop_city,
                 CASE WHEN shop_name LIKE '%МТРЦ%' THEN 'МТРЦ'
                      WHEN shop_name LIKE '%ТЦ%' OR shop_name LIKE '%ТРЦ%' THEN 'ТЦ'
                      WHEN shop_name LIKE '%ТК%' THEN 'ТК'
                      WHEN shop_name LIKE '%ТРК%' THEN 'ТРК'
                      ELSE 'UNKNOWN' END AS shop_type
          FROM shops),
  ap AS (SELECT p.*, pr.item_category_id, cat.type, shp.shop_city, shp.shop_type
         FROM panel p LEFT JOIN products pr ON pr.item_id = p.item_id
         LEFT JOIN cat ON cat.item_category_id = pr.item_category_id
         LEFT JOIN shp ON shp.shop_id = p.shop_id)
"""


def group_means_sql(stems: list[str]) -> str:
    """DuckDB check statement for lagged group means: aggregate per (period, group),
    attach to the pair's row, then self-join the pair's row k periods back."""
    ctes = []
    for stem in stems:
        keys = list(GROUP_MEANS[stem])
        key_list = ", ".join(["date_block_num", *keys])
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys) or "TRUE"
        ctes.append(
            f", g_{stem} AS (SELECT {key_list}, AVG(item_cnt_month) AS m FROM ap WHERE {not_null} GROUP BY {key_list})"
        )
    attach = []
    for stem in stems:
        keys = ["date_block_num", *GROUP_MEANS[stem]]
        cond = " AND ".join(f"g_{stem}.{k} = ap.{k}" for k in keys)
        attach.append(f"LEFT JOIN g_{stem} ON {cond}")
    with_means = (
        ", wm AS (SELECT ap.date_block_num, ap.shop_id, ap.item_id, "
        + ", ".join(f"g_{stem}.m AS m_{stem}" for stem in stems)
        + " FROM ap " + " ".join(attach) + ")"
    )
    selects, joins = [], []
    for k in TARGET_LAGS:
        joins.append(
            f"LEFT JOIN wm l{k} ON l{k}.shop_id = w.shop_id AND l{k}.item_id = w.item_id "
            f"AND l{k}.date_block_num = w.date_block_num - {k}"
        )
    for stem in stems:
        for k in TARGET_LAGS:
            selects.append(f"l{k}.m_{stem} AS {stem}_avg_item_cnt_lag_{k}")
    return (
        "WITH" + PANEL_CTE + ATTR_CTE + "".join(ctes) + with_means
        + " SELECT w.date_block_num, w.shop_id, w.item_id, " + ", ".join(selects)
        + " FROM wm w " + " ".join(joins)
    )


LAGGED_MARKET_MEANS_SQL = group_means_sql(["date", "date_type"])
LAGGED_ITEM_MEANS_SQL = group_means_sql(["date_item"])
LAGGED_SHOP_MEANS_SQL = group_means_sql(["date_shop"])
LAGGED_CATEGORY_MEANS_SQL = group_means_sql(["date_cat", "date_cat_shop"])
LAGGED_CITY_MEANS_SQL = group_means_sql(["date_city", "date_item_city"])
LAGGED_SHOPTYPE_MEANS_SQL = group_means_sql(["date_shoptype", "date_item_shoptype"])


def trend_sql(value_cte: str, base_cte: str, out: str) -> str:
    """First defined (L_k - B) / B over lags 1..6, 12 taken through the pair's row."""
    lags = (1, 2, 3, 4, 5, 6, 12)
    joins = " ".join(
        f"LEFT JOIN v l{k} ON l{k}.shop_id = p.shop_id AND l{k}.item_id = p.item_id AND l{k}.date_block_num = p.date_block_num - {k}"
        for k in lags
    )
    deltas = ", ".join(f"(l{k}.val - b.base) / NULLIF(b.base, 0)" for k in lags)
    return (
        "WITH" + PANEL_CTE + ", v AS (" + value_cte + "), bb AS (" + base_cte + ")"
        + " SELECT p.date_block_num, p.shop_id, p.item_id, COALESCE(" + deltas + ", 0.0) AS " + out
        + " FROM panel p JOIN bb b ON b.date_block_num = p.date_block_num AND b.shop_id = p.shop_id AND b.item_id = p.item_id "
        + joins
    )


PRICE_TREND_SQL = trend_sql(
    "SELECT p.date_block_num, p.shop_id, p.item_id, ip.mp AS val FROM panel p LEFT JOIN "
    "(SELECT date_block_num, item_id, AVG(item_price) AS mp FROM daily_sales GROUP BY date_block_num, item_id) ip "
    "ON ip.date_block_num = p.date_block_num AND ip.item_id = p.item_id",
    "SELECT p.date_block_num, p.shop_id, p.item_id, ib.b AS base FROM panel p LEFT JOIN "
    "(SELECT item_id, AVG(item_price) AS b FROM daily_sales GROUP BY item_id) ib ON ib.item_id = p.item_id",
    "delta_price_lag",
)

ITEM_SALES_TREND_SQL = trend_sql(
    "SELECT p.date_block_num, p.shop_id, p.item_id, im.m AS val FROM panel p JOIN "
    "(SELECT date_block_num, item_id, AVG(item_cnt_month) AS m FROM panel GROUP BY date_block_num, item_id) im "
    "ON im.date_block_num = p.date_block_num AND im.item_id = p.item_id",
    "SELECT p.date_block_num, p.shop_id, p.item_id, ib.b AS base FROM panel p JOIN "
    "(SELECT item_id, AVG(item_cnt_month) AS b FROM panel GROUP BY item_id) ib ON ib.item_id = p.item_id",
    "delta_cnt_month_lag",
)

PAST_ONLY_ITEM_SALES_TREND_SQL = trend_sql(
    "SELECT p.date_block_num, p.shop_id, p.item_id, im.m AS val FROM panel p JOIN "
    "(SELECT date_block_num, item_id, AVG(item_cnt_month) AS m FROM panel GROUP BY date_block_num, item_id) im "
    "ON im.date_block_num = p.date_block_num AND im.item_id = p.item_id",
    "SELECT p.date_block_num, p.shop_id, p.item_id, "
    "(SELECT AVG(q.item_cnt_month) FROM panel q WHERE q.item_id = p.item_id AND q.date_block_num < p.date_block_num "
    "AND q.date_block_num < 34) AS base FROM panel p",
    "delta_cnt_month_lag_past",
)

PAIR_SALES_TREND_SQL = trend_sql(
    "SELECT date_block_num, shop_id, item_id, item_cnt_month AS val FROM panel",
    "SELECT p.date_block_num, p.shop_id, p.item_id, pb.b AS base FROM panel p JOIN "
    "(SELECT shop_id, item_id, AVG(item_cnt_month) AS b FROM panel GROUP BY shop_id, item_id) pb "
    "ON pb.shop_id = p.shop_id AND pb.item_id = p.item_id",
    "delta2_cnt_month_lag",
)

FORECAST_NAIVE_BASELINE_SQL = "WITH" + PANEL_CTE + """,
e AS (SELECT d.date_block_num, d.item_cnt_month AS y, COALESCE(q.item_cnt_month, 0) AS f
      FROM dense d LEFT JOIN dense q
        ON q.shop_id = d.shop_id AND q.item_id = d.item_id AND q.date_block_num = d.date_block_num - 1)
SELECT date_block_num, COUNT(*) AS n_pairs, AVG(y) AS mean_count,
       SQRT(AVG((y - f) * (y - f))) AS naive_rmse, AVG(ABS(y - f)) AS naive_mae, SQRT(AVG(y * y)) AS zero_rmse
FROM e WHERE date_block_num > (SELECT MIN(date_block_num) FROM dense)
GROUP BY date_block_num
"""

DORMANT_REQUEST_FLAGS_SQL = """
WITH piv AS (SELECT item_id, date_block_num, SUM(COALESCE(item_cnt_day, 0)) AS s FROM daily_sales GROUP BY item_id, date_block_num),
     seen AS (SELECT DISTINCT item_id FROM daily_sales),
     busy AS (SELECT DISTINCT item_id FROM piv WHERE date_block_num BETWEEN 28 AND 33 AND s <> 0)
SELECT r."ID", (s.item_id IS NOT NULL AND b.item_id IS NULL) AS dormant
FROM forecast_requests r LEFT JOIN seen s ON s.item_id = r.item_id LEFT JOIN busy b ON b.item_id = r.item_id
"""

SHOP_ATTRIBUTES_SQL = """
WITH a AS (SELECT shop_id,
                  CASE WHEN strpos(shop_name, ' ') > 0 THEN substr(shop_name, 1, strpos(shop_name, ' ') - 1) ELSE shop_name END AS shop_city,
                  CASE WHEN shop_name LIKE '%МТРЦ%' THEN 'МТРЦ'
                       WHEN shop_name LIKE '%ТЦ%' OR shop_name LIKE '%ТРЦ%' THEN 'ТЦ'
                       WHEN shop_name LIKE '%ТК%' THEN 'ТК'
                       WHEN shop_name LIKE '%ТРК%' THEN 'ТРК'
                       ELSE 'UNKNOWN' END AS shop_type
           FROM shops)
SELECT shop_id, shop_city, shop_type,
       CAST((SELECT COUNT(DISTINCT b.shop_city) FROM a b WHERE b.shop_city < a.shop_city) AS INTEGER) AS shop_city_code,
       CAST((SELECT COUNT(DISTINCT b.shop_type) FROM a b WHERE b.shop_type < a.shop_type) AS INTEGER) AS shop_type_code
FROM a
"""

CATEGORY_ATTRIBUTES_SQL = """
WITH a AS (SELECT item_category_id,
                  regexp_replace(split_part(item_category_name, '-', 1), '^\\s+|\\s+$', '', 'g') AS type,
                  regexp_replace(CASE WHEN strpos(item_category_name, '-') > 0 THEN split_part(item_category_name, '-', 2)
                                      ELSE item_category_name END, '^\\s+|\\s+$', '', 'g') AS subtype
           FROM categories)
SELECT item_category_id, type, subtype,
       CAST((SELECT COUNT(DISTINCT b.type) FROM a b WHERE b.type < a.type) AS INTEGER) AS type_code,
       CAST((SELECT COUNT(DISTINCT b.subtype) FROM a b WHERE b.subtype < a.subtype) AS INTEGER) AS subtype_code
FROM a
"""


def _pivot_sql(key: str) -> str:
    cols = ", ".join(
        f"CAST(COALESCE(SUM(COALESCE(item_cnt_day, 0)) FILTER (WHERE date_block_num = {p}), 0) AS DOUBLE) AS \"{p}\""
        for p in range(HISTORY_PERIODS)
    )
    return f"SELECT {key}, {cols} FROM daily_sales GROUP BY {key}"


ITEM_PERIOD_PIVOT_SQL = _pivot_sql("item_id")
SHOP_PERIOD_PIVOT_SQL = _pivot_sql("shop_id")
