"""Distribution-shaping transforms of the training panel's target-lag features.

Each transform learns a handful of numbers per column (a skewness, three
percentiles, a 5 x 5 covariance) in one aggregation pass; only those numbers
reach the driver, and the rows are then rewritten by a plain projection.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.numeric import boxcox1p
from panelcraft.operators.panel import KEYS, TARGET, TARGET_LAGS
from panelcraft.plans.sales_panel import TRAINING_PANEL_SPLIT_SQL, training_panel_split

LAG_COLUMNS = [f"{TARGET}_lag_{k}" for k in TARGET_LAGS]
SKEW_LIMIT = 0.75
BOXCOX_LAMBDA = 0.15
PCA_COMPONENTS = 3


def skewness_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population skewness m3 / m2^1.5 per column; NULL for a constant column."""
    aggs = []
    for c in cols:
        aggs += [F.skewness(c).alias(f"sk_{c}"), F.var_pop(c).alias(f"v_{c}")]
    row = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("feature"),
                 F.when(F.col(f"v_{c}") > 0, F.col(f"sk_{c}")).alias("skewness"))
        for c in cols
    ]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.feature", "_e.skewness")


def feature_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population skewness of the target and each filled target lag."""
    return skewness_profile(training_panel_split(spark, base_dir), [TARGET, *LAG_COLUMNS])


def deskew(df: DataFrame, cols: list[str], limit: float = SKEW_LIMIT, lam: float = BOXCOX_LAMBDA) -> DataFrame:
    """Box-Cox transform (of 1 + x) every column whose skewness exceeds ``limit``.

    The skewness joins the rows as one broadcast row, so a single query measures and transforms
    ``df`` and shuffles its sources once for both.
    """
    # A NaN compares as larger than any limit, but says nothing about the shape.
    skewed = (F.col("skewness") > limit) & ~F.isnan("skewness")
    flags = skewness_profile(df, cols).agg(
        *[F.coalesce(F.bool_or((F.col("feature") == c) & skewed), F.lit(False)).alias(f"_skewed_{c}") for c in cols]
    )
    shaped = {c: F.when(F.col(f"_skewed_{c}"), boxcox1p(F.col(c), lam)).otherwise(F.col(c)) for c in cols}
    return df.crossJoin(F.broadcast(flags)).withColumns(shaped).select(*df.columns)


def panel_deskew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training panel with its skewed target lags Box-Cox transformed."""
    df = training_panel_split(spark, base_dir).select(*KEYS, "split", TARGET, *LAG_COLUMNS)
    return deskew(df, LAG_COLUMNS)


def robust_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - median) / (q3 - q1) with exact, linearly interpolated percentiles.

    Exact percentiles keep a counter per distinct value; the lag features are
    clipped monthly counts, so their distinct values are few.
    """
    row = df.agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(f"q_{c}") for c in cols]).first()
    out = df
    for c in cols:
        q1, med, q3 = row[f"q_{c}"] or (None, None, None)
        iqr = 1.0 if q1 is None or q3 == q1 else q3 - q1
        out = out.withColumn(c, (F.col(c) - F.lit(med).cast("double")) / F.lit(iqr))
    return out


def panel_robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training panel with each target lag centred on its median and scaled by its IQR."""
    df = training_panel_split(spark, base_dir).select(*KEYS, "split", TARGET, *LAG_COLUMNS)
    return robust_scale(df, LAG_COLUMNS)


def principal_axes(df: DataFrame, cols: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column means and the ``k`` leading unit eigenvectors of the covariance.

    The covariance (divisor n) comes from one distributed aggregation of
    first and second moments; only the d x d matrix is decomposed locally.
    Each eigenvector is signed so its largest-magnitude entry is positive.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order].T
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return mean, axes


def pca_project(df: DataFrame, cols: list[str], k: int = PCA_COMPONENTS, keep: list[str] | None = None) -> DataFrame:
    """Project centred rows of ``cols`` onto their ``k`` leading principal axes."""
    mean, axes = principal_axes(df, cols, k)
    comps = []
    for j, axis in enumerate(axes, start=1):
        terms = [(F.col(c) - float(mean[i])) * float(axis[i]) for i, c in enumerate(cols)]
        comps.append(reduce(lambda a, b: a + b, terms).alias(f"pc_{j}"))
    return df.select(*(keep or []), *comps)


def panel_pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-panel target-lag vectors projected on their three leading components."""
    df = training_panel_split(spark, base_dir)
    return pca_project(df, LAG_COLUMNS, PCA_COMPONENTS, keep=KEYS)


# ---- DuckDB statements for the tests ---------------------------------


_SPLIT_CTE = "WITH tps AS (" + TRAINING_PANEL_SPLIT_SQL + ")"


def _skew_expr(c: str) -> str:
    m2 = f"(AVG({c} * {c}) - AVG({c}) * AVG({c}))"
    m3 = f"(AVG({c} * {c} * {c}) - 3 * AVG({c}) * AVG({c} * {c}) + 2 * POW(AVG({c}), 3))"
    return f"CASE WHEN VAR_POP({c}) > 0 THEN {m3} / POW({m2}, 1.5) END"


FEATURE_SKEW_PROFILE_SQL = _SPLIT_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_skew_expr(c)} AS skewness FROM tps" for c in [TARGET, *LAG_COLUMNS]
)

PANEL_ROBUST_SCALE_SQL = _SPLIT_CTE + ", q AS (SELECT " + ", ".join(
    f"QUANTILE_CONT({c}, 0.25) AS a_{c}, QUANTILE_CONT({c}, 0.5) AS m_{c}, QUANTILE_CONT({c}, 0.75) AS b_{c}"
    for c in LAG_COLUMNS
) + " FROM tps) SELECT date_block_num, shop_id, item_id, split, item_cnt_month, " + ", ".join(
    f"({c} - m_{c}) / CASE WHEN b_{c} = a_{c} THEN 1 ELSE b_{c} - a_{c} END AS {c}" for c in LAG_COLUMNS
) + " FROM tps, q"
