"""Construction years parsed from free text, and age bands per owning company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.text import earliest_year

# Whole texts that carry no four-digit year but still name one.
LITERAL_YEARS = {"80年代": 1980}
REPORT_YEAR = 2021
# Age bands as (column, exclusive lower age, inclusive upper age); None = open.
AGE_BANDS = [
    ("year_10", None, 10),
    ("year_20", 10, 20),
    ("year_30", 20, 30),
    ("year_40", 30, 40),
    ("year_50", 40, 50),
    ("year_other", 50, None),
]


def parse_years(buildings: DataFrame) -> DataFrame:
    """building_id, PID and the earliest four-digit year in FD_VALUE (NULL if none)."""
    return buildings.select(
        "building_id", "PID", earliest_year(F.col("FD_VALUE"), LITERAL_YEARS).alias("year")
    )


def _in_band(age: Column, lo: int | None, hi: int | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (age > lo)
    if hi is not None:
        cond = cond & (age <= hi)
    return cond


def age_band_counts(years: DataFrame, companies: DataFrame, report_year: int = REPORT_YEAR) -> DataFrame:
    """One row per company with the number of its buildings in each age band.

    Buildings are aggregated per owner first (map-side), so a company owning a
    third of all buildings costs no more than any other; companies without
    buildings get zeros, owners that are not companies are ignored.
    """
    age = F.lit(report_year) - F.col("year")
    per_owner = (
        years.where(F.col("year").isNotNull() & F.col("PID").isNotNull())
        .groupBy(F.col("PID").alias("company_id"))
        .agg(*[F.count_if(_in_band(age, lo, hi)).alias(name) for name, lo, hi in AGE_BANDS])
    )
    names = [name for name, _, _ in AGE_BANDS]
    return companies.join(per_owner, "company_id", "left").na.fill(0, subset=names).select(
        "id", "company_id", "company_name", *[F.col(n).cast("long").alias(n) for n in names]
    )
