"""Sales ingest: validate the raw feed, quarantine bad rows, repair negative
prices, and build the stored monthly sales table and its derived reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions.numeric import month_of_period
from panelcraft.operators.dimensions import category_attributes, shop_attributes
from panelcraft.operators.panel import ITEM, KEYS, PERIOD, SHOP
from panelcraft.session import scratch_path
from panelcraft.sources.csv_io import read_damaged_csv
from panelcraft.sources.tables import SCHEMAS, read_table

MAX_COUNT = 1000.0
MAX_PRICE = 100000.0
LAST_HISTORY_PERIOD = 33
DAILY_COLUMNS = [f.name for f in SCHEMAS["daily_sales"].fields]
MONTHLY_COLUMNS = [*KEYS, "item_cnt_month", "month", "item_category_id", "type_code", "sub_type_code", "shop_city_code"]


def rejection_reason(known_item: Column, reject_negative_price: bool = False) -> Column:
    """First failing check of a daily row, NULL when the row is valid."""
    cnt, price = F.col("item_cnt_day"), F.col("item_price")
    reason = (
        F.when(cnt.isNull(), "null_count")
        .when(cnt > MAX_COUNT, "count_over_1000")
        .when(price.isNull(), "null_price")
        .when(price > MAX_PRICE, "price_over_100000")
    )
    if reject_negative_price:
        reason = reason.when(price < 0, "negative_price")
    return reason.when(~known_item, "unknown_item")


def attach_item_category(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join each daily row to its product's category (NULL when unknown).

    Spark broadcasts the catalogue when its size allows; otherwise this is a
    shuffle join whose hot item keys AQE splits across tasks.
    """
    cats = products.select(ITEM, F.col("item_category_id").alias("_cat"), F.lit(True).alias("_known"))
    return daily.join(cats, ITEM, "left")


def validate_daily(daily: DataFrame, products: DataFrame, reject_negative_price: bool = False) -> DataFrame:
    """Every daily row with its category, ``valid`` flag and rejection ``reason``."""
    joined = attach_item_category(daily, products)
    reason = rejection_reason(F.coalesce(F.col("_known"), F.lit(False)), reject_negative_price)
    return joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def exact_median_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values when even).

    Rows are first reduced to (key, value, multiplicity); cumulative counts over
    the distinct values of each key then locate the middle rank(s).  Work per
    key grows with its number of distinct values, not with its row count.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_m"))
    w = Window.partitionBy(key).orderBy(value)
    cum = counted.withColumn("_hi", F.sum("_m").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_m").over(Window.partitionBy(key))
    )
    cum = cum.withColumn("_lo", F.col("_hi") - F.col("_m") + 1)
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    hit1 = (F.col("_lo") <= r1) & (r1 <= F.col("_hi"))
    hit2 = (F.col("_lo") <= r2) & (r2 <= F.col("_hi"))
    return cum.groupBy(key).agg(
        ((F.max(F.when(hit1, F.col(value))) + F.max(F.when(hit2, F.col(value)))) / 2).alias("median")
    )


def repair_negative_prices(kept: DataFrame) -> DataFrame:
    """Replace a negative price by the median price of its item's kept rows
    (the negative rows included).  Only items that have a negative price are
    ranked."""
    negative_items = kept.where(F.col("item_price") < 0).select(ITEM).distinct()
    candidates = kept.join(negative_items, ITEM, "left_semi")
    medians = exact_median_by_key(candidates, ITEM, "item_price")
    return kept.join(medians, ITEM, "left").withColumn(
        "item_price", F.when(F.col("item_price") < 0, F.col("median")).otherwise(F.col("item_price"))
    ).drop("median")


def clean_daily(daily: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows with repaired prices and item_category_id, rejected rows with reason)."""
    checked = validate_daily(daily, products)
    kept = checked.where(F.col("valid")).select(*DAILY_COLUMNS, F.col("_cat").alias("item_category_id"))
    rejected = checked.where(~F.col("valid")).select(*DAILY_COLUMNS, "reason")
    return repair_negative_prices(kept), rejected


def ingest_daily_sales(daily: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Store kept rows partitioned by period under ``out_dir/clean`` and rejected
    rows with their reason under ``out_dir/quarantine``.

    Each run overwrites both folders as a whole, so rerunning after a stop
    leaves exactly one copy of every row.
    """
    kept, rejected = clean_daily(daily, products)
    kept.write.mode("overwrite").partitionBy(PERIOD).parquet(f"{out_dir}/clean")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = daily.sparkSession
    return spark.read.parquet(f"{out_dir}/clean").select(*DAILY_COLUMNS, "item_category_id")


def ingest_csv_feed(spark: SparkSession, paths: str | list[str], out_dir: str) -> DataFrame:
    """Load daily sales from CSV files with damaged records; returns all records, damaged ones as text.

    One pass writes intact rows to ``out_dir/records/state=clean`` and the others to
    ``out_dir/records/state=quarantine``.
    """
    found = read_damaged_csv(spark, paths, SCHEMAS["daily_sales"])
    state = F.when(F.col("damaged_record").isNull(), "clean").otherwise("quarantine")
    found.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(f"{out_dir}/records")
    return spark.read.schema(found.schema).parquet(f"{out_dir}/records").select(*found.columns)


def _sales_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "daily_sales"), read_table(spark, base_dir, "products")


def sales_ingest_validated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, price-repaired daily rows as stored by the ingest job."""
    out_dir = out_dir or scratch_path(spark, "sales_ingest")
    return ingest_daily_sales(*_sales_inputs(spark, base_dir), out_dir)


def monthly_totals(kept: DataFrame, categories: DataFrame, shops: DataFrame) -> DataFrame:
    """Unclipped monthly totals per (period, shop, item) with calendar month and codes."""
    cats = F.broadcast(category_attributes(categories).select(
        "item_category_id", "type_code", F.col("subtype_code").alias("sub_type_code")))
    shop_codes = F.broadcast(shop_attributes(shops).select(SHOP, "shop_city_code"))
    monthly = kept.groupBy(*KEYS).agg(
        F.sum("item_cnt_day").alias("item_cnt_month"), F.first("item_category_id").alias("item_category_id")
    )
    return (
        monthly.join(cats, "item_category_id", "left")
        .join(shop_codes, SHOP, "left")
        .withColumn("month", month_of_period(F.col(PERIOD), 1).cast("int"))
        .select(*MONTHLY_COLUMNS)
    )


def write_monthly_table(monthly: DataFrame, path: str) -> DataFrame:
    """Store the monthly table partitioned by period (overwriting any earlier run)."""
    monthly.write.mode("overwrite").partitionBy(PERIOD).parquet(path)
    return monthly.sparkSession.read.parquet(path).select(*MONTHLY_COLUMNS)


def monthly_sales_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sales per shop, item and period with month and category/city codes."""
    out_dir = out_dir or scratch_path(spark, "monthly_sales")
    kept = ingest_daily_sales(*_sales_inputs(spark, base_dir), f"{out_dir}/ingest")
    monthly = monthly_totals(kept, read_table(spark, base_dir, "categories"), read_table(spark, base_dir, "shops"))
    return write_monthly_table(monthly, f"{out_dir}/monthly")


def shop_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units and row count per shop and period from the cleaned rows."""
    kept, _ = clean_daily(*_sales_inputs(spark, base_dir))
    return kept.groupBy(SHOP, PERIOD).agg(
        F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"),
        F.sum("item_cnt_day").alias("units"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def last_period_price_lookup(spark: SparkSession, base_dir: str, period: int = LAST_HISTORY_PERIOD) -> DataFrame:
    """Per request: priced-sale count (kept as item_price) and mean price in the last period."""
    kept, _ = clean_daily(*_sales_inputs(spark, base_dir))
    stats = kept.where(F.col(PERIOD) == period).groupBy(SHOP, ITEM).agg(
        F.count("item_price").alias("item_price"), F.avg("item_price").alias("item_price_mean")
    )
    requests = read_table(spark, base_dir, "forecast_requests")
    return requests.join(stats, [SHOP, ITEM], "left").select(
        "ID", SHOP, ITEM, "item_price", "item_price_mean"
    )


# ---- DuckDB statements for the tests ---------------------------------

CLEAN_CTE = """
kept0 AS (SELECT d.*, p.item_category_id FROM daily_sales d JOIN products p ON p.item_id = d.item_id
          WHERE d.item_cnt_day IS NOT NULL AND d.item_cnt_day <= 1000 AND d.item_price IS NOT NULL AND d.item_price <= 100000),
med AS (SELECT item_id, MEDIAN(item_price) AS m FROM kept0 GROUP BY item_id),
kept AS (SELECT k.date, k.date_block_num, k.shop_id, k.item_id,
                CASE WHEN k.item_price < 0 THEN med.m ELSE k.item_price END AS item_price,
                k.item_cnt_day, k.item_category_id
         FROM kept0 k JOIN med ON med.item_id = k.item_id)
"""

SALES_INGEST_VALIDATED_SQL = "WITH" + CLEAN_CTE + "SELECT * FROM kept"

SHOP_MONTH_REVENUE_SQL = "WITH" + CLEAN_CTE + """
SELECT shop_id, date_block_num, SUM(item_price * item_cnt_day) AS revenue, SUM(item_cnt_day) AS units, COUNT(*) AS n_rows
FROM kept GROUP BY shop_id, date_block_num
"""

LAST_PERIOD_PRICE_LOOKUP_SQL = "WITH" + CLEAN_CTE + """
, s AS (SELECT shop_id, item_id, COUNT(item_price) AS c, AVG(item_price) AS m FROM kept WHERE date_block_num = 33 GROUP BY shop_id, item_id)
SELECT r."ID", r.shop_id, r.item_id, s.c AS item_price, s.m AS item_price_mean
FROM forecast_requests r LEFT JOIN s ON s.shop_id = r.shop_id AND s.item_id = r.item_id
"""

MONTHLY_SALES_TABLE_SQL = "WITH" + CLEAN_CTE + """
, cat AS (SELECT item_category_id,
                 regexp_replace(split_part(item_category_name, '-', 1), '^\\s+|\\s+$', '', 'g') AS t,
                 regexp_replace(CASE WHEN strpos(item_category_name, '-') > 0 THEN split_part(item_category_name, '-', 2)
                                     ELSE item_category_name END, '^\\s+|\\s+$', '', 'g') AS st FROM categories),
  catc AS (SELECT item_category_id, CAST(DENSE_RANK() OVER (ORDER BY t) - 1 AS INTEGER) AS type_code,
                  CAST(DENSE_RANK() OVER (ORDER BY st) - 1 AS INTEGER) AS sub_type_code FROM cat),
  shc AS (SELECT shop_id, CAST(DENSE_RANK() OVER (ORDER BY CASE WHEN strpos(shop_name, ' ') > 0
                 THEN substr(shop_name, 1, strpos(shop_name, ' ') - 1) ELSE shop_name END) - 1 AS INTEGER) AS shop_city_code FROM shops),
  m AS (SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS item_cnt_month, ANY_VALUE(item_category_id) AS item_category_id
        FROM kept GROUP BY date_block_num, shop_id, item_id)
SELECT m.date_block_num, m.shop_id, m.item_id, m.item_cnt_month, CAST(m.date_block_num % 12 + 1 AS INTEGER) AS month,
       m.item_category_id, catc.type_code, catc.sub_type_code, shc.shop_city_code
FROM m LEFT JOIN catc ON catc.item_category_id = m.item_category_id LEFT JOIN shc ON shc.shop_id = m.shop_id
"""
