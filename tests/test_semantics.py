"""Hand-built inputs for the subtle rules: grid shape, clipping after summing,
lags by period value, group means through the pair's own rows, trends, the two
"since last sale" readings, dormancy, bands, name parsing, years and ages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcraft.functions.numeric import boxcox1p, round_half_even
from panelcraft.functions.text import earliest_year, extract_surname, extract_title, split_type_subtype
from panelcraft.operators import passengers as P
from panelcraft.operators.buildings import age_band_counts, parse_years, LITERAL_YEARS
from panelcraft.operators.panel import (
    KEYS,
    SalesPanel,
    SalesTables,
    item_recent_activity,
    pair_sales_trend_column,
    periods_since_last_nonzero_column,
    periods_since_last_sale_column,
    target_lag_columns,
)
from panelcraft.plans.sales_panel import group_mean_lag_columns

DAILY = "date string, date_block_num int, shop_id int, item_id bigint, item_price double, item_cnt_day double"


def sales(spark, rows, requests=()):
    daily = spark.createDataFrame([("01.01.2019", p, s, i, 1.0, c) for p, s, i, c in rows], DAILY)
    return SalesTables(
        daily=daily,
        products=spark.createDataFrame([(i, f"item {i}", 1) for i in range(1, 10)],
                                       "item_id bigint, item_name string, item_category_id int"),
        categories=spark.createDataFrame([(1, "Film - Blu-Ray")], "item_category_id int, item_category_name string"),
        shops=spark.createDataFrame([(1, "Town ТЦ A"), (2, "Town ТК B")], "shop_id int, shop_name string"),
        requests=spark.createDataFrame(list(requests), "ID bigint, shop_id int, item_id bigint"),
    )


def by_key(df, col):
    return {tuple(r[k] for k in KEYS): r[col] for r in df.collect()}


def test_grid_is_per_period(spark):
    sp = SalesPanel(sales(spark, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 1, 1.0)]))
    grid = sp.grid().collect()
    per = {}
    for r in grid:
        per[r["date_block_num"]] = per.get(r["date_block_num"], 0) + 1
    assert per == {0: 4, 1: 1}


def test_clip_applies_to_monthly_sum(spark):
    sp = SalesPanel(sales(spark, [(0, 1, 1, 15.0), (0, 1, 1, 15.0), (0, 1, 2, 2.0), (0, 1, 2, -3.0)]))
    got = by_key(sp.dense(), "item_cnt_month")
    assert got[(0, 1, 1)] == 20.0 and got[(0, 1, 2)] == 0.0


def test_lags_count_periods_not_rows(spark):
    sp = SalesPanel(sales(spark, [(0, 1, 1, 5.0), (1, 1, 1, 6.0), (3, 1, 1, 7.0)]))
    out = sp.panel.select(*KEYS, *target_lag_columns((1, 2)))
    lag1, lag2 = by_key(out, "item_cnt_month_lag_1"), by_key(out, "item_cnt_month_lag_2")
    assert [lag1[(p, 1, 1)] for p in (0, 1, 3)] == [None, 5.0, None]
    assert [lag2[(p, 1, 1)] for p in (0, 1, 3)] == [None, None, 6.0]


def test_group_mean_lag_goes_through_the_pairs_row(spark):
    # Shop 1 sells item 1 in period 0; item 2 appears only from period 1.
    sp = SalesPanel(sales(spark, [(0, 1, 1, 4.0), (1, 1, 1, 1.0), (1, 1, 2, 2.0)]))
    df = sp.with_group_means(sp.attached, ["date_shop"])
    got = by_key(df.select(*KEYS, *group_mean_lag_columns(["date_shop"], (1,))), "date_shop_avg_item_cnt_lag_1")
    assert got[(1, 1, 2)] is None
    assert got[(1, 1, 1)] == 4.0


def test_group_means_equal_those_of_the_panel(spark):
    # Made up for the test: an item listed twice, one without a category, and missing keys.
    rows = [(0, 1, 1, 4.0), (0, 2, 2, 3.0), (0, 2, 3, 30.0), (0, None, 2, 2.0), (0, 1, None, 5.0), (None, 1, 1, 6.0),
            (1, 1, 1, -2.0), (1, 2, 99, 7.0), (1, 2, 4, None)]
    tables = sales(spark, rows, requests=[(1, 1, 1), (2, 3, 5), (3, 2, 99)])
    products = [(1, "a", 1), (1, "a", 1), (2, "b", 2), (3, "c", 1), (4, "d", 2), (5, "e", None)]
    tables.products = spark.createDataFrame(products, "item_id bigint, item_name string, item_category_id int")
    sp = SalesPanel(tables)
    keys = {"date": [], "date_shop": ["shop_id"], "date_cat": ["item_category_id"], "date_cat_shop": ["item_category_id", "shop_id"]}
    got = [r.asDict() for r in sp.with_group_means(sp.attached, list(keys)).collect()]
    assert {r["date_block_num"] for r in got} == {None, 0, 1, 34}
    for stem, names in keys.items():
        group = lambda r: (r["date_block_num"], *(r[n] for n in names))
        for r in got:
            same = [x["item_cnt_month"] for x in got if group(x) == group(r)]
            expected = None if None in group(r) else pytest.approx(sum(same) / len(same))
            assert r[f"_m_{stem}"] == expected, (stem, r)


def test_pair_trend(spark):
    sp = SalesPanel(sales(spark, [(0, 1, 1, 2.0), (1, 1, 1, 4.0), (2, 1, 1, 0.0), (0, 1, 2, 0.0), (1, 1, 2, 0.0)]))
    got = by_key(sp.panel.select(*KEYS, pair_sales_trend_column()), "delta2_cnt_month_lag")
    assert [got[(p, 1, 1)] for p in (0, 1, 2)] == pytest.approx([0.0, 0.0, 1.0])
    assert [got[(p, 1, 2)] for p in (0, 1)] == [0.0, 0.0]


def test_since_last_sale_two_readings(spark):
    rows = [(0, 1, 1, 0.0), (1, 1, 1, 3.0), (2, 1, 1, 0.0), (4, 1, 1, 0.0)]
    panel = SalesPanel(sales(spark, rows)).panel
    prev = by_key(panel.select(*KEYS, periods_since_last_sale_column()), "item_shop_last_sale")
    nz = by_key(panel.select(*KEYS, periods_since_last_nonzero_column()), "item_shop_last_nonzero")
    assert [prev[(p, 1, 1)] for p in (0, 1, 2, 4)] == [-1, -1, 1, 2]
    assert [nz[(p, 1, 1)] for p in (0, 1, 2, 4)] == [-1, -1, 1, 3]


def test_dormancy(spark):
    rows = [(27, 1, 1, 1.0), (30, 1, 2, 1.0), (30, 1, 2, -1.0), (30, 1, 3, 1.0), (31, 1, 3, -1.0)]
    sp = SalesPanel(sales(spark, rows))
    flags = {r["item_id"]: r["dormant"] for r in item_recent_activity(sp.totals, 28, 33).collect()}
    assert flags == {1: True, 2: True, 3: False}
    assert 4 not in flags


def test_bands(spark):
    df = spark.createDataFrame([(s,) for s in (1, 2, 4, 5, 7, 8, 9)], "n int")
    fam = [r[0] for r in df.select(P.band(F.col("n"), P.FAMILY_SIZE_BANDS)).collect()]
    tic = [r[0] for r in df.select(P.band(F.col("n"), P.TICKET_COUNT_BANDS)).collect()]
    assert fam == [1, 2, 2, 1, 1, 0, 0]
    assert tic == [1, 2, 2, 1, 1, 1, 0]


def test_name_parsing(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Roe, Mlle. Ann",), ("Poe, Prof. Li",), ("NoComma",), (" Doe ,  Mr .  X",)], "Name string")
    out = df.select(extract_title(F.col("Name")).alias("t"), extract_surname(F.col("Name")).alias("s"))
    out = out.select("t", "s", P.title_group(F.col("t")).alias("g")).collect()
    assert [r["g"] for r in out] == ["Miss", None, None, "Mr"]
    assert [r["s"] for r in out] == ["Roe", "Poe", "NoComma", "Doe"]


def test_category_split(spark):
    df = spark.createDataFrame([("Film - Blu-Ray",), ("Delivery",), ("Games -\tPC\t",)], "n string")
    t, s = split_type_subtype(F.col("n"))
    assert [tuple(r) for r in df.select(t, s).collect()] == [("Film", "Blu"), ("Delivery", "Delivery"), ("Games", "PC")]


def test_years(spark):
    texts = ["2003/1998", "123456", "80年代", "unknown", "２００１", " 2005 ", None, "", "约1975年"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(earliest_year(F.col("t"), LITERAL_YEARS)).collect()]
    assert got == [1998, 1234, 1980, None, 2001, 2005, None, None, 1975]


def test_age_bands(spark):
    b = spark.createDataFrame([(i, 1, str(y)) for i, y in enumerate([2030, 2011, 2010, 1971, 1970])] + [(9, None, "1990")],
                              "building_id bigint, PID bigint, FD_VALUE string")
    c = spark.createDataFrame([(1, 1, "A"), (2, 2, "B")], "id bigint, company_id bigint, company_name string")
    rows = {r["company_id"]: r for r in age_band_counts(parse_years(b), c).collect()}
    bands = ["year_10", "year_20", "year_30", "year_40", "year_50", "year_other"]
    assert [rows[1][x] for x in bands] == [2, 1, 0, 0, 1, 1]
    assert [rows[2][x] for x in bands] == [0] * 6


def test_family_rules_positive_wins(spark):
    # Made-up passengers: one family with a dead woman and a surviving man, and an
    # unlabelled member; another family with no labels at all.
    lab = spark.createDataFrame(
        [(1, 0, 1, "Kay, Mrs. A", "female", 30.0, 1, 0, "T1", 10.0, None, "S"),
         (2, 1, 1, "Kay, Mr. B", "male", 35.0, 1, 0, "T1", 10.0, None, "S")],
        "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
        "Ticket string, Fare double, Cabin string, Embarked string")
    unl = spark.createDataFrame(
        [(3, 1, "Kay, Master. C", "male", 4.0, 0, 2, "T1", 10.0, None, "S"),
         (4, 3, "Lee, Mr. D", "male", 20.0, 1, 0, "T2", 7.0, None, "S"),
         (5, 3, "Lee, Mrs. E", "female", 20.0, 1, 0, "T2", 7.0, None, "S")],
        "PassengerId bigint, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, "
        "Ticket string, Fare double, Cabin string, Embarked string")
    df = P.derived_passengers(lab, unl)
    sets = {r["Surname"]: (r["in_dead_set"], r["in_survived_set"]) for r in P.family_outcome_sets(df).collect()}
    assert sets == {"Kay": (True, True)}
    out = {r["PassengerId"]: r for r in P.apply_family_override(df, P.family_outcome_sets(df)).collect()}
    assert (out[3]["Sex"], out[3]["Age"], out[3]["Title"]) == ("female", 5.0, "Miss")
    assert (out[4]["Sex"], out[4]["Age"]) == ("male", 20.0)
    assert (out[1]["Sex"], out[1]["Age"]) == ("female", 30.0)


def test_rounding_and_boxcox(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.0,)], "x double")
    got = df.select(round_half_even(F.col("x")), boxcox1p(F.col("x"), 0.15)).collect()
    assert [r[0] for r in got] == [0.0, 2.0, 2.0, -2.0]
    assert got[0][1] == pytest.approx((1.5 ** 0.15 - 1) / 0.15)
    assert got[3][1] is None


def test_statistics(spark):
    from panelcraft.operators.profile import numeric_stats
    from panelcraft.plans.panel_transforms import robust_scale, skewness_profile
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    s = numeric_stats(df, "x").first()
    assert (s["mean"], s["median"], s["max"]) == (4.0, 2.5, 10.0)
    assert s["std_pop"] == pytest.approx(3.535534, abs=1e-6)
    assert skewness_profile(df, ["x"]).first()["skewness"] == pytest.approx(1.018234, abs=1e-6)
    scaled = sorted(r[0] for r in robust_scale(df, ["x"]).collect())
    assert scaled[0] == pytest.approx((1 - 2.5) / (4.75 - 1.75))


def test_fare_fill_mean_or_median(spark):
    # Made-up passengers: three class-3 port-S fares and one missing fare.
    rows = [(1, 3, "S", 1.0), (2, 3, "S", 2.0), (3, 3, "S", 10.0), (4, 3, "S", None), (5, 1, None, 50.0)]
    df = spark.createDataFrame(rows, "PassengerId bigint, Pclass int, Embarked string, Fare double")
    mean = {r["PassengerId"]: (r["Embarked"], r["Fare"]) for r in P.impute_fare_port(df).collect()}
    median = {r["PassengerId"]: r["Fare"] for r in P.impute_fare_port(df, "median").collect()}
    assert mean[4] == ("S", pytest.approx(13.0 / 3)) and mean[5] == ("C", 50.0)
    assert median[4] == 2.0
