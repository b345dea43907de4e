"""The forecast jobs see only the past, and their errors are those of the forecasts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcraft.operators.panel import PERIOD, SalesTables
from panelcraft.plans import buildings, launches
from panelcraft.sources.tables import SCHEMAS

FEW_ROUNDS = dict(maxIter=3, maxDepth=4)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def panel_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("panels"))


def other_last_month(spark, base, folder, since=33) -> str:
    """The tables in ``base`` with other counts and prices from a period on, made up for these tests."""
    for name in ("products", "categories", "shops", "forecast_requests"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    last = F.col(PERIOD) >= since
    daily = spark.read.parquet(f"{base}/daily_sales.parquet")
    daily = daily.withColumn("item_cnt_day", F.when(last, F.col("item_cnt_day") * 7 + 3).otherwise(F.col("item_cnt_day")))
    daily = daily.withColumn("item_price", F.when(last, 5.0).otherwise(F.col("item_price")))
    daily.write.parquet(f"{folder}/daily_sales.parquet")
    return str(folder)


def tables(spark, **rows) -> SalesTables:
    names = {"daily": "daily_sales", "products": "products", "categories": "categories", "shops": "shops", "requests": "forecast_requests"}
    return SalesTables(**{f: spark.createDataFrame(rows.get(f, []), SCHEMAS[n]) for f, n in names.items()})


def test_launches_fall_back_from_shop_to_category_to_all(spark, monkeypatch):
    sale = lambda period, shop, item, n: ("", period, shop, item, 1.0, float(n))
    made = tables(
        spark,
        # Item 1 may be older than the data; 2 and 3 start in period 1 in shops 1 and 2.
        daily=[sale(0, 1, 1, 9), sale(1, 1, 2, 30), sale(1, 2, 3, 4), sale(2, 3, 2, 8)],
        products=[(1, "", 10), (2, "", 20), (3, "", 30), (4, "", 20), (5, "", 10), (7, "", 20)],
        requests=[(1, 1, 4), (2, 3, 7), (3, 1, 5), (4, 1, 6), (5, 1, 2)],
    )
    monkeypatch.setattr(launches, "load_sales_tables", lambda *_: made)
    got = {r["ID"]: tuple(r)[3:] for r in launches.new_item_launch_forecast(spark, "").collect()}
    assert got == {1: (20.0, "shop_category", 1), 2: (10.0, "category", 2), 3: (6.0, "all", 4), 4: (6.0, "all", 4)}
    made.daily = made.daily.limit(0)
    assert {tuple(r)[3:] for r in launches.new_item_launch_forecast(spark, "").collect()} == {(None, None, 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listed_and_counted_buildings_are_all_buildings(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    bands = [n for n, _, _ in buildings.AGE_BANDS]
    counted = buildings.age_report(spark, base).dropDuplicates(["company_id"]).agg(F.sum(sum(F.col(c) for c in bands))).first()[0]
    left_out = buildings.building_report_exclusions(spark, base)
    assert counted + left_out.count() == spark.read.parquet(f"{base}/buildings.parquet").count()
    assert left_out.where("NOT owner_unknown AND NOT year_unknown").count() == 0
