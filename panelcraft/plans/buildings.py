"""Building-age report: parse free-text years, count buildings per company and
age band, write the numbered report, and match it to another company list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from panelcraft.functions.text import earliest_year, remove_ws
from panelcraft.operators.buildings import AGE_BANDS, LITERAL_YEARS, age_band_counts, parse_years
from panelcraft.operators.ranking import zero_based_row_number
from panelcraft.session import scratch_path
from panelcraft.sources.csv_io import read_csv, write_csv
from panelcraft.sources.tables import read_table

#: Edits within which a name is suggested for another.
MOST_EDITS = 2
REPORT_COLUMNS = ["row_num", "company_id", "company_name", *[n for n, _, _ in AGE_BANDS]]
REPORT_SCHEMA = StructType(
    [StructField("row_num", IntegerType()), StructField("company_id", LongType()),
     StructField("company_name", StringType())]
    + [StructField(n, LongType()) for n, _, _ in AGE_BANDS]
)


def building_year_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest four-digit year in each building's free-text construction year."""
    return parse_years(read_table(spark, base_dir, "buildings"))


def age_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company (numbered by id from 0): building counts in six age bands."""
    years = parse_years(read_table(spark, base_dir, "buildings"))
    counts = age_band_counts(years, read_table(spark, base_dir, "companies"))
    return zero_based_row_number(counts, "id").select(*REPORT_COLUMNS)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as headed UTF-8 CSV and return it as read back."""
    write_csv(report.select(*REPORT_COLUMNS), path)
    return read_csv(report.sparkSession, path, REPORT_SCHEMA)


def building_age_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The age report, written to CSV (a fresh folder when no path is given)."""
    path = out_path or scratch_path(spark, "building_age_report")
    return write_report(age_report(spark, base_dir), path)


def building_report_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings that the age report leaves out, with what each lacks: a known owner, a year or both."""
    owners = read_table(spark, base_dir, "companies").select(F.col("company_id").alias("PID")).distinct()
    found = read_table(spark, base_dir, "buildings").join(owners.withColumn("_known", F.lit(True)), "PID", "left")
    lacking = found.select(
        "building_id", "PID", "FD_VALUE",
        F.col("_known").isNull().alias("owner_unknown"),
        earliest_year(F.col("FD_VALUE"), LITERAL_YEARS).isNull().alias("year_unknown"),
    )
    return lacking.where(F.col("owner_unknown") | F.col("year_unknown"))


def name_key(c):
    """Matching key for company names: all white space removed, full-width brackets
    folded to their ASCII forms."""
    return remove_ws(F.translate(c, "（）", "()"))


def match_report_by_name(report: DataFrame, names: DataFrame, name_col: str = "tmp") -> DataFrame:
    """Attach report counts to each listed name, exact match first, then by key.

    Every row of ``names`` appears at least once, with all its columns; a name shared
    by several report rows yields one row per report row; unmatched names keep NULL
    counts.
    """
    counts = [n for n, _, _ in AGE_BANDS]
    rep = report.select(
        F.col("company_name").alias("company_name"), "company_id", *counts
    ).withColumn("_key", name_key(F.col("company_name")))
    listed = names.withColumn("_key", name_key(F.col(name_col)))
    written = rep.select(F.col("company_name").alias("_written")).distinct()
    listed = listed.join(written, F.col(name_col) == F.col("_written"), "left")
    known, unknown = listed.where("_written is not null"), listed.where("_written is null")
    exact = known.join(rep.drop("_key"), F.col("_written") == F.col("company_name")).withColumn("match", F.lit("exact"))
    by_key = unknown.join(rep, "_key", "left").withColumn("match", F.when(F.col("company_name").isNull(), "none").otherwise("normalised"))
    columns = [*names.columns, "company_name", "company_id", *counts, "match"]
    return exact.select(*columns).unionByName(by_key.select(*columns))


def company_report_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age report matched by name to the company directory, a second list without codes.

    Each entry keeps its id, so names listed twice stay apart, and its superior company.
    ``listed_name`` is the name as the directory writes it.
    """
    entries = read_table(spark, base_dir, "company_directory").select(
        "entry_id", F.col("tmp").alias("superior"), F.col("company_name").alias("listed_name")
    )
    return match_report_by_name(age_report(spark, base_dir), entries, "listed_name")


def shortened(name: Column, most: int = MOST_EDITS) -> Column:
    """Hashes of ``name`` with up to ``most`` characters left out, in every way, itself included.

    Two names that ``most`` edits turn into each other share one: leave out, in each, the
    characters that were replaced or that the other lacks.
    """
    def without_one(text: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
        return F.transform(at, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))

    found = forms = F.array(name)
    for _ in range(most):
        forms = F.array_distinct(F.flatten(F.transform(forms, without_one)))
        found = F.concat(found, forms)
    return F.array_distinct(F.transform(found, lambda text: F.xxhash64(text)))


def suggest_names(wanted: DataFrame, known: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """For each different ``name`` of ``wanted``, the nearest ``name`` of ``known`` within ``most`` edits.

    An edit inserts, removes or replaces one character.  Returns name, distance, suggested_id and
    suggested_name; ties go to the smallest ``id``, names without a near one have no row.  Only names with a shortened
    form in common are compared, so common words such as legal forms bring no pairs together.  A name of n
    characters has about n * n / 2 such forms, which suits names, not texts.
    """
    wanted = wanted.where("name IS NOT NULL").select("name").distinct().withColumn("form", F.explode(shortened(F.col("name"), most)))
    known = known.where("name IS NOT NULL").groupBy(F.col("name").alias("suggested_name")).agg(F.min("id").alias("suggested_id"))
    known = known.withColumn("form", F.explode(shortened(F.col("suggested_name"), most)))
    distance = F.levenshtein("name", "suggested_name", most)
    near = wanted.join(known, "form").withColumn("distance", distance).where("distance >= 0")
    return near.groupBy("name").agg(F.min(F.struct("distance", "suggested_id", "suggested_name")).alias("_best")).select("name", "_best.*")


def company_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory entries whose name no company bears exactly, each with the most similar company name, if one is near."""
    companies = read_table(spark, base_dir, "companies").select("id", F.col("company_name").alias("name"))
    entries = read_table(spark, base_dir, "company_directory").select("entry_id", "company_name")
    unmatched = entries.join(companies, F.col("company_name") == F.col("name"), "left_anti")
    near = suggest_names(unmatched.select(F.col("company_name").alias("name")), companies)
    return unmatched.join(near, F.col("company_name") == F.col("name"), "left").select(
        "entry_id", "company_name", "suggested_id", "suggested_name", "distance"
    )


# ---- DuckDB statements for the tests ---------------------------------

BUILDING_YEAR_PARSE_SQL = """
WITH t AS (SELECT building_id, "PID", "FD_VALUE",
                  translate("FD_VALUE", '０１２３４５６７８９', '0123456789') AS v FROM buildings),
y AS (SELECT building_id, "PID", "FD_VALUE",
             list_min(list_transform(regexp_extract_all(v, '[0-9]{4}'), lambda x: CAST(x AS INTEGER))) AS yr FROM t)
SELECT building_id, "PID", CAST(COALESCE(yr, CASE WHEN "FD_VALUE" = '80年代' THEN 1980 END) AS INTEGER) AS year FROM y
"""

BUILDING_AGE_REPORT_SQL = "WITH yy AS (" + BUILDING_YEAR_PARSE_SQL + """),
a AS (SELECT "PID", 2021 - year AS age FROM yy WHERE year IS NOT NULL AND "PID" IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.id) - 1 AS INTEGER) AS row_num, c.company_id, c.company_name,
       CAST(COUNT(a.age) FILTER (WHERE a.age <= 10) AS BIGINT) AS year_10,
       CAST(COUNT(a.age) FILTER (WHERE a.age > 10 AND a.age <= 20) AS BIGINT) AS year_20,
       CAST(COUNT(a.age) FILTER (WHERE a.age > 20 AND a.age <= 30) AS BIGINT) AS year_30,
       CAST(COUNT(a.age) FILTER (WHERE a.age > 30 AND a.age <= 40) AS BIGINT) AS year_40,
       CAST(COUNT(a.age) FILTER (WHERE a.age > 40 AND a.age <= 50) AS BIGINT) AS year_50,
       CAST(COUNT(a.age) FILTER (WHERE a.age > 50) AS BIGINT) AS year_other
FROM companies c LEFT JOIN a ON a."PID" = c.company_id
GROUP BY c.id, c.company_id, c.company_name
"""

BUILDING_REPORT_EXCLUSIONS_SQL = "WITH yy AS (" + BUILDING_YEAR_PARSE_SQL + """),
r AS (SELECT b.building_id, b."PID", b."FD_VALUE",
             b."PID" IS NULL OR b."PID" NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL) AS owner_unknown,
             NOT EXISTS (SELECT 1 FROM yy WHERE yy.building_id = b.building_id AND yy.year IS NOT NULL) AS year_unknown
      FROM buildings b)
SELECT * FROM r WHERE owner_unknown OR year_unknown
"""
