"""Distributed helpers against brute-force answers on small generated rows."""

from __future__ import annotations

import random
import re
import statistics

from pyspark.sql import functions as F

from panelcraft.functions.text import earliest_year
from panelcraft.operators.profile import numeric_stats
from panelcraft.plans.sales_ingest import exact_median_by_key


def test_exact_median_by_key_matches_statistics_median(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 6), float(rng.choice([1, 2, 2, 3, 5, 8, 13, -1]))) for _ in range(400)]
    rows += [(99, 4.0)]  # a key with a single value
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["k"]: r["median"] for r in exact_median_by_key(df, "k", "v").collect()}
    for k in {k for k, _ in rows}:
        assert got[k] == statistics.median([v for kk, v in rows if kk == k])


def test_earliest_year_matches_a_regex_scan(spark):
    rng = random.Random(5)
    alphabet = "0123456789 /-年月约.x"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["y"] for r in df.select("i", earliest_year(F.col("t")).alias("y")).collect()}
    for i, t in enumerate(texts):
        runs = [int(x) for x in re.findall(r"[0-9]{4}", t)]
        assert got[i] == (min(runs) if runs else None)


def test_median_is_found_without_one_counter_for_all_values(spark):
    for values in ([], [None], [3.0], [1.0, 2.0], [5.0, 1.0, 1.0, None, 9.0], [float(k * k % 101) for k in range(500)]):
        df = spark.createDataFrame([(v,) for v in values], "v double")
        stats = numeric_stats(df, "v")
        known = [v for v in values if v is not None]
        assert stats.first()["median"] == (statistics.median(known) if known else None)
        assert "median(" not in stats._jdf.queryExecution().toString()
