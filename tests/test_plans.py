"""Plan shape: no Python in the panel's hot path, no cartesian products, and a
shuffle count that does not grow with the number of lags."""

from __future__ import annotations

from panelcraft.operators.panel import KEYS, SalesPanel, load_sales_tables, price_trend_column, target_lag_columns
from panelcraft.plans.sales_panel import build_feature_panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lag_count_does_not_add_shuffles(spark, data_root):
    sp = SalesPanel(load_sales_tables(spark, f"{data_root}/sf0.001"))
    one = _plan(sp.panel.select(*KEYS, *target_lag_columns((1,))))
    five = _plan(sp.panel.select(*KEYS, *target_lag_columns()))
    assert one.count("Exchange") == five.count("Exchange")
    assert "hashpartitioning(shop_id" not in five


def test_feature_panel_plan_is_jvm_only(spark, data_root):
    sp = SalesPanel(load_sales_tables(spark, f"{data_root}/sf0.001"))
    plan = _plan(build_feature_panel(sp))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert forbidden not in plan
    # Only the item re-hash of the totals (reused) and small aggregates shuffle;
    # no window re-partitions the panel.
    assert "hashpartitioning(shop_id" not in plan
    assert "hashpartitioning(date_block_num, item_id" not in plan


def test_active_shops_need_no_rehash_of_the_totals(spark, data_root):
    sp = SalesPanel(load_sales_tables(spark, f"{data_root}/sf0.001"))
    plan = _plan(sp.panel.select(*KEYS, price_trend_column()))
    # Dealt out by item: the sold items, the sales and the requests.
    assert plan.count("REPARTITION_BY_NUM") == 3


def test_group_totals_move_the_sales_once(spark, data_root):
    sp = SalesPanel(load_sales_tables(spark, f"{data_root}/sf0.001"), prices=False)
    # The sums are stored after one pass by item; what follows works on these few rows.
    assert "hashpartitioning(item_id" not in _plan(sp.group_totals())
    assert sp.totals.columns == [*KEYS, "cnt_raw"]
