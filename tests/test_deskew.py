"""Which columns are reshaped, and that measuring and reshaping share the shuffled rows."""

from __future__ import annotations

from math import nan

import pytest

from panelcraft.plans.panel_transforms import deskew

COLUMNS = ["skewed", "even", "constant", "unknown", "empty"]


def table(spark, rows):
    return spark.createDataFrame(rows, "id int, skewed double, even double, constant double, unknown double, empty double")


def test_only_skewed_columns_change(spark):
    rows = [(i, 20.0 if i == 9 else 0.0, float(i), 7.0, nan if i == 3 else float(i == 9), None) for i in range(10)]
    rows.append((None, None, 4.5, 7.0, 0.0, None))
    got = deskew(table(spark, rows), COLUMNS)
    assert got.columns == ["id", *COLUMNS]
    by_id = {r["id"]: r for r in got.collect()}
    assert by_id[9]["skewed"] == pytest.approx((21.0 ** 0.15 - 1) / 0.15) and by_id[None]["skewed"] is None
    for row in rows:
        assert repr(tuple(by_id[row[0]])[2:]) == repr(row[2:])
    assert deskew(table(spark, []), COLUMNS).collect() == []


def test_rows_are_shuffled_once_for_both_uses(spark):
    rows = [(i, 20.0 if i == 9 else 0.0, 1.0, 1.0, 1.0, 1.0) for i in range(10)]
    got = deskew(table(spark, rows).repartition(4, "id"), COLUMNS)
    got.collect()
    assert "ReusedExchange" in got._jdf.queryExecution().executedPlan().toString()
