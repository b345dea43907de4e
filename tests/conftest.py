"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
connection over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = [
    "daily_sales", "products", "categories", "shops", "forecast_requests",
    "passengers_labelled", "passengers_unlabelled", "companies", "buildings",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("panelcraft-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> None:
    """Same columns, same row count, and equal values row by row after sorting by ``keys``."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a = actual.sort_values(keys).reset_index(drop=True)
    e = expected.sort_values(keys).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = (np.isnan(xv) & np.isnan(yv)) | (np.abs(xv - yv) <= tol * (1 + np.abs(yv)))
        else:
            ok = (x.isna() & y.isna()) | (x.astype(object) == y.astype(object))
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ"
