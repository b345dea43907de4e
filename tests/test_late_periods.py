"""Periods beyond the known history and constant features, on rows made up for these tests."""

from __future__ import annotations

from panelcraft.operators.passengers import anova_f_scores


def test_constant_feature_has_no_score(spark):
    table = spark.createDataFrame([(i % 2, 7.1, float(i)) for i in range(11)], "Survived int, same double, other double")
    got = {r["feature"]: r["f_score"] for r in anova_f_scores(table, ["same", "other"]).collect()}
    assert got["same"] is None and got["other"] is not None
