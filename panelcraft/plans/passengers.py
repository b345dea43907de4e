"""Passenger jobs: stacked table, derived columns, imputation, family rules,
encodings and label summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.operators import passengers as P
from panelcraft.operators.components import connected_components

NUMERIC = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
SUMMARY_ATTRIBUTES = ["Pclass", "Sex", "Embarked"]
TOP_K_FEATURES = 20
DENSITY_POINTS = 100
Z_95 = 1.96


def _derived(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.derived_passengers(*P.load_passengers(spark, base_dir))


def passenger_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled and unlabelled passengers in one table; NULL label = to classify."""
    return P.stack(*P.load_passengers(spark, base_dir))


def passenger_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Honorific of each passenger and its title group."""
    df = P.with_titles(passenger_stack(spark, base_dir))
    return df.select(P.ID, "raw_title", "Title")


def family_size_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Family size aboard and its band."""
    return P.with_family(passenger_stack(spark, base_dir)).select(P.ID, "FamilySize", "FamilyLabel")


def ticket_group_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers sharing each passenger's ticket, and the band of that count."""
    return P.with_ticket_group(passenger_stack(spark, base_dir)).select(P.ID, "TicketCount", "TicketGroup")


def surname_group_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surname, passengers sharing it, and the band of that count."""
    df = P.with_surname_group(passenger_stack(spark, base_dir))
    return df.select(P.ID, "Surname", "FamilyGroup", "SurnameGroupLabel")


def passenger_travel_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who travelled together by ticket or by surname and cabin, and how the others of each group fared.

    Each passenger is tied to the first one with the same ticket and to the first one with the same
    surname and cabin; chains of such ties make a group.
    """
    everyone = P.with_surname_group(passenger_stack(spark, base_dir)).select(P.ID, "Ticket", "Surname", "Cabin", P.LABEL)

    def ties(*keys: str) -> DataFrame:
        known = everyone.dropna(subset=list(keys))
        first = known.groupBy(*keys).agg(F.min(P.ID).alias("first"))
        return known.join(first, list(keys)).where(F.col(P.ID) > F.col("first")).select(P.ID, "first")

    groups = connected_components(ties("Ticket").union(ties("Surname", "Cabin"))).withColumnRenamed("node", P.ID)
    placed = everyone.join(groups, P.ID, "left").withColumn("group_id", F.coalesce("component", P.ID))
    totals = placed.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count_distinct("Ticket").alias("n_tickets"), F.sum(P.LABEL).alias("_saved"), F.count(P.LABEL).alias("_known")
    )
    own_known = F.col(P.LABEL).isNotNull().cast("int")
    others = F.try_divide(F.col("_saved") - F.coalesce(P.LABEL, F.lit(0)), F.col("_known") - own_known)
    return placed.join(totals, "group_id").select(P.ID, "group_id", "group_size", "n_tickets", others.cast("double").alias("others_rate"))


def cabin_deck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deck letter of the cabin, 'U' when unknown."""
    return P.with_deck(passenger_stack(spark, base_dir)).select(P.ID, "Deck")


def age_group_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages filled with the (class, sex, title) group mean."""
    df = P.with_titles(passenger_stack(spark, base_dir))
    return P.impute_age_by_group(df).select(P.ID, "Age")


def fare_port_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ports filled with 'C', missing fares with the class-3 / port-S mean."""
    return P.impute_fare_port(passenger_stack(spark, base_dir)).select(P.ID, "Embarked", "Fare")


def family_outcome_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surnames in the dead set and in the survived set."""
    return P.family_outcome_sets(_derived(spark, base_dir))


def family_outcome_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sex, Age and Title of unlabelled passengers after the family rewrite."""
    derived = _derived(spark, base_dir)
    sets = P.family_outcome_sets(derived)
    df = P.impute_age_by_group(derived)
    out = P.apply_family_override(df, sets)
    return out.where(F.col(P.LABEL).isNull()).select(P.ID, "Sex", "Age", "Title")


def any_member_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surnames flagged by any labelled member's outcome."""
    return P.any_member_flags(_derived(spark, base_dir)).select("Surname", "female_died", "male_survived")


def _encoding_input(spark: SparkSession, base_dir: str) -> DataFrame:
    df = P.with_deck(P.with_titles(passenger_stack(spark, base_dir)))
    return P.impute_fare_port(df)


def passenger_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """(PassengerId, feature, value) indicators for sex, port, title and deck levels."""
    df = _encoding_input(spark, base_dir)
    return P.one_hot_long(df, P.CATEGORICAL)


def passenger_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model matrix: numeric features plus one-hot indicators, one row per passenger."""
    feats = P.passenger_features(*P.load_passengers(spark, base_dir))
    levels = P.category_levels(feats, P.CATEGORICAL)
    numeric = [c for c in P.FEATURE_COLUMNS if c not in P.CATEGORICAL]
    return feats.select(P.ID, P.LABEL, *numeric, *P.one_hot_columns(levels))


def passenger_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns standardised with labelled-row means and population deviations."""
    df = passenger_stack(spark, base_dir)
    out = P.population_scale(df, NUMERIC, df.where(F.col(P.LABEL).isNotNull()))
    return out.select(P.ID, *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def rank_f_scores(scores: DataFrame, k: int = TOP_K_FEATURES) -> DataFrame:
    """Rank by F descending (NULL last, ties by name); mark the best ``k``."""
    order = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("feature").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= k)


def anova_feature_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger features ranked by one-way ANOVA F against survival."""
    labelled, _ = P.load_passengers(spark, base_dir)
    df = labelled.withColumn("sex_male", (F.col("Sex") == "male").cast("int"))
    df = df.withColumn("sex_male", F.coalesce(F.col("sex_male"), F.lit(0)))
    scores = P.anova_f_scores(df, [*NUMERIC, "sex_male"])
    return rank_f_scores(scores).select("feature", "f_score", "rank", "selected")


def _attribute_long(labelled: DataFrame) -> DataFrame:
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
             for a in SUMMARY_ATTRIBUTES]
    return labelled.select(P.LABEL, F.explode(F.array(*pairs)).alias("_p")).select(
        "_p.attribute", "_p.value", P.LABEL
    ).where(F.col("value").isNotNull())


def label_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survival rate with a normal 95% interval per class, sex and port value."""
    labelled, _ = P.load_passengers(spark, base_dir)
    g = _attribute_long(labelled).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(P.LABEL).alias("survival_rate"),
        F.stddev_samp(P.LABEL).alias("_s"),
    )
    half = F.when(F.col("n") > 1, F.lit(Z_95) * F.col("_s") / F.sqrt(F.col("n")))
    return g.select(
        "attribute", "value", "n", "survival_rate",
        (F.col("survival_rate") - half).alias("ci_low"),
        (F.col("survival_rate") + half).alias("ci_high"),
    )


def label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per (attribute value, label) among labelled passengers."""
    labelled, _ = P.load_passengers(spark, base_dir)
    return _attribute_long(labelled).groupBy("attribute", "value", P.LABEL).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_density(spark: SparkSession, base_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of age per label on an even grid [0, oldest age].

    Ages are first reduced to (label, age, multiplicity); each distinct age is
    then spread over the fixed grid of ``points`` and summed per grid point.
    Only the oldest age and two per-label statistics are scalar inputs.
    """
    labelled, _ = P.load_passengers(spark, base_dir)
    ages = labelled.where(F.col("Age").isNotNull() & F.col(P.LABEL).isNotNull())
    oldest = ages.agg(F.max("Age")).first()[0]
    stats = ages.groupBy(P.LABEL).agg(
        F.count(F.lit(1)).alias("n_c"), F.stddev_samp("Age").alias("s_c")
    )
    stats = stats.withColumn("h", F.col("s_c") * F.pow(F.col("n_c").cast("double"), -0.2)).where(
        (F.col("n_c") >= 2) & (F.col("h") > 0)
    )
    counted = ages.groupBy(P.LABEL, "Age").agg(F.count(F.lit(1)).alias("m"))
    spread = counted.join(F.broadcast(stats), P.LABEL).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    x = F.lit(oldest).cast("double") * F.col("i") / F.lit(points - 1)
    kernel = F.exp(-F.pow((x - F.col("Age")) / F.col("h"), 2) / 2) / math.sqrt(2 * math.pi)
    return spread.groupBy(P.LABEL, "i").agg(
        F.first(x).alias("x"),
        (F.sum(F.col("m") * kernel) / (F.first("n_c") * F.first("h"))).alias("density"),
    ).select(P.LABEL, "i", "x", "density")


def group_rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of surnames at each mean survival rate of their labelled members."""
    labelled, _ = P.load_passengers(spark, base_dir)
    rates = P.with_surname_group(labelled.select(P.ID, P.LABEL, "Name")).groupBy("Surname").agg(
        F.avg(P.LABEL).alias("survival_rate")
    )
    return rates.groupBy("survival_rate").agg(F.count(F.lit(1)).alias("n_surnames"))


def ticket_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every ticket value over both passenger tables."""
    df = passenger_stack(spark, base_dir)
    return df.groupBy(F.col("Ticket").alias("ticket")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("ticket").asc()
    )


# ---- DuckDB statements for the tests ---------------------------------

STACK_CTE = """
stacked AS (SELECT "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"
            FROM passengers_labelled
            UNION ALL
            SELECT "PassengerId", NULL, "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"
            FROM passengers_unlabelled),
titled AS (SELECT *, CASE WHEN strpos("Name", ',') > 0 THEN
                     NULLIF(regexp_replace(split_part(substr("Name", strpos("Name", ',') + 1), '.', 1), '^\\s+|\\s+$', '', 'g'), '')
                   END AS raw_title FROM stacked),
grouped AS (SELECT *, CASE WHEN raw_title IN ('Capt', 'Col', 'Major', 'Dr', 'Rev') THEN 'Officer'
                           WHEN raw_title IN ('Don', 'Sir', 'the Countess', 'Dona', 'Lady') THEN 'Royalty'
                           WHEN raw_title IN ('Mme', 'Ms', 'Mrs') THEN 'Mrs'
                           WHEN raw_title IN ('Mlle', 'Miss') THEN 'Miss'
                           WHEN raw_title = 'Mr' THEN 'Mr'
                           WHEN raw_title IN ('Master', 'Jonkheer') THEN 'Master' END AS "Title",
                      regexp_replace(split_part("Name", ',', 1), '^\\s+|\\s+$', '', 'g') AS "Surname"
            FROM titled)
"""

PASSENGER_STACK_SQL = "WITH" + STACK_CTE + "SELECT * EXCLUDE (raw_title, \"Title\", \"Surname\") FROM grouped"

PASSENGER_TITLES_SQL = "WITH" + STACK_CTE + 'SELECT "PassengerId", raw_title, "Title" FROM grouped'

FAMILY_SIZE_BAND_SQL = """
SELECT "PassengerId", CAST(fs AS INTEGER) AS "FamilySize",
       CAST(CASE WHEN fs BETWEEN 2 AND 4 THEN 2 WHEN fs = 1 OR fs BETWEEN 5 AND 7 THEN 1 WHEN fs > 7 THEN 0 END AS INTEGER) AS "FamilyLabel"
FROM (SELECT "PassengerId", "SibSp" + "Parch" + 1 AS fs FROM passengers_labelled
      UNION ALL SELECT "PassengerId", "SibSp" + "Parch" + 1 FROM passengers_unlabelled)
"""

TICKET_GROUP_BAND_SQL = "WITH" + STACK_CTE + """
, c AS (SELECT "Ticket", COUNT(*) AS n FROM stacked GROUP BY "Ticket")
SELECT s."PassengerId", c.n AS "TicketCount",
       CAST(CASE WHEN c.n BETWEEN 2 AND 4 THEN 2 WHEN c.n = 1 OR c.n BETWEEN 5 AND 8 THEN 1 WHEN c.n > 8 THEN 0 END AS INTEGER) AS "TicketGroup"
FROM stacked s JOIN c ON c."Ticket" = s."Ticket"
"""

SURNAME_GROUP_BAND_SQL = "WITH" + STACK_CTE + """
, c AS (SELECT "Surname", COUNT(*) AS n FROM grouped GROUP BY "Surname")
SELECT g."PassengerId", g."Surname", c.n AS "FamilyGroup",
       CAST(CASE WHEN c.n BETWEEN 2 AND 3 THEN 2 WHEN c.n = 1 OR c.n BETWEEN 4 AND 8 THEN 1 WHEN c.n > 8 THEN 0 END AS INTEGER) AS "SurnameGroupLabel"
FROM grouped g JOIN c ON c."Surname" = g."Surname"
"""

CABIN_DECK_SQL = "WITH" + STACK_CTE + """SELECT "PassengerId", COALESCE(substr("Cabin", 1, 1), 'U') AS "Deck" FROM stacked"""

AGE_GROUP_IMPUTE_SQL = "WITH" + STACK_CTE + """
, m AS (SELECT "Pclass", "Sex", "Title", AVG("Age") AS a FROM grouped
        WHERE "Age" IS NOT NULL AND "Title" IS NOT NULL AND "Pclass" IS NOT NULL AND "Sex" IS NOT NULL
        GROUP BY "Pclass", "Sex", "Title")
SELECT g."PassengerId", COALESCE(g."Age", m.a) AS "Age"
FROM grouped g LEFT JOIN m ON m."Pclass" = g."Pclass" AND m."Sex" = g."Sex" AND m."Title" = g."Title"
"""

FARE_PORT_IMPUTE_SQL = "WITH" + STACK_CTE + """
SELECT "PassengerId", COALESCE("Embarked", 'C') AS "Embarked",
       COALESCE("Fare", (SELECT AVG("Fare") FROM stacked WHERE "Pclass" = 3 AND "Embarked" = 'S')) AS "Fare"
FROM stacked
"""

FAMILY_SETS_CTE = """
, fam AS (SELECT g.*, c.n AS fg FROM grouped g JOIN (SELECT "Surname", COUNT(*) AS n FROM grouped GROUP BY "Surname") c
          ON c."Surname" = g."Surname"),
  rates AS (SELECT "Surname",
                   AVG(CASE WHEN "Sex" = 'female' OR "Age" <= 12 THEN "Survived" END) AS rate_w,
                   AVG(CASE WHEN "Sex" = 'male' AND "Age" > 12 THEN "Survived" END) AS rate_m
            FROM fam WHERE fg >= 2 AND "Survived" IS NOT NULL GROUP BY "Surname"),
  sets AS (SELECT "Surname", COALESCE(rate_w < 1, FALSE) AS in_dead_set, COALESCE(rate_m > 0, FALSE) AS in_survived_set
           FROM rates WHERE rate_w < 1 OR rate_m > 0)
"""

FAMILY_OUTCOME_SETS_SQL = "WITH" + STACK_CTE + FAMILY_SETS_CTE + 'SELECT "Surname", in_dead_set, in_survived_set FROM sets'

FAMILY_OUTCOME_OVERRIDE_SQL = "WITH" + STACK_CTE + FAMILY_SETS_CTE + """
, m AS (SELECT "Pclass", "Sex", "Title", AVG("Age") AS a FROM grouped
        WHERE "Age" IS NOT NULL AND "Title" IS NOT NULL GROUP BY "Pclass", "Sex", "Title"),
  imp AS (SELECT g.*, COALESCE(g."Age", m.a) AS age2 FROM grouped g
          LEFT JOIN m ON m."Pclass" = g."Pclass" AND m."Sex" = g."Sex" AND m."Title" = g."Title")
SELECT i."PassengerId",
       CASE WHEN s.in_survived_set THEN 'female' WHEN s.in_dead_set THEN 'male' ELSE i."Sex" END AS "Sex",
       CASE WHEN s.in_survived_set THEN 5.0 WHEN s.in_dead_set THEN 60.0 ELSE i.age2 END AS "Age",
       CASE WHEN s.in_survived_set THEN 'Miss' WHEN s.in_dead_set THEN 'Mr' ELSE i."Title" END AS "Title"
FROM imp i LEFT JOIN sets s ON s."Surname" = i."Surname"
WHERE i."Survived" IS NULL
"""

ANY_MEMBER_FLAGS_SQL = "WITH" + STACK_CTE + """
, f AS (SELECT "Surname",
               BOOL_OR("Sex" = 'female' AND "SibSp" + "Parch" + 1 >= 2 AND "Survived" = 0) AS female_died,
               BOOL_OR("Sex" = 'male' AND "Survived" = 1) AS male_survived
        FROM grouped WHERE "Survived" IS NOT NULL GROUP BY "Surname")
SELECT "Surname", female_died, male_survived FROM f WHERE female_died OR male_survived
"""

PASSENGER_STANDARD_SCALE_SQL = "WITH" + STACK_CTE + ", st AS (SELECT " + ", ".join(
    f'AVG("{c}") AS m_{c}, CASE WHEN STDDEV_POP("{c}") = 0 THEN 1 ELSE STDDEV_POP("{c}") END AS s_{c}' for c in NUMERIC
) + ' FROM stacked WHERE "Survived" IS NOT NULL) SELECT "PassengerId", ' + ", ".join(
    f'CAST(("{c}" - m_{c}) / s_{c} AS DOUBLE) AS "{c}"' for c in NUMERIC
) + " FROM stacked, st"

ANOVA_FEATURE_RANKING_SQL = """
WITH lab AS (SELECT *, CASE WHEN "Sex" = 'male' THEN 1 ELSE 0 END AS sex_male FROM passengers_labelled),
long AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST(\"{f}\" AS DOUBLE) AS x, \"Survived\" AS y FROM lab WHERE \"{f}\" IS NOT NULL"
    for f in [*NUMERIC, "sex_male"]
) + """),
cls AS (SELECT feature, y, COUNT(*) AS n_c, AVG(x) AS mc FROM long GROUP BY feature, y),
tot AS (SELECT feature, COUNT(*) AS n, AVG(x) AS m FROM long GROUP BY feature),
ssw AS (SELECT l.feature, SUM((l.x - c.mc) * (l.x - c.mc)) AS w FROM long l JOIN cls c ON c.feature = l.feature AND c.y = l.y GROUP BY l.feature),
ssb AS (SELECT c.feature, SUM(c.n_c * (c.mc - t.m) * (c.mc - t.m)) AS b, MAX(t.n) AS n FROM cls c JOIN tot t ON t.feature = c.feature GROUP BY c.feature),
f AS (SELECT b.feature, CASE WHEN w.w > 0 AND b.n > 2 THEN b.b / (w.w / (b.n - 2)) END AS f_score FROM ssb b JOIN ssw w ON w.feature = b.feature)
SELECT feature, f_score, CAST(ROW_NUMBER() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS INTEGER) AS rank,
       ROW_NUMBER() OVER (ORDER BY f_score DESC NULLS LAST, feature) <= 20 AS selected
FROM f
"""

LABEL_LONG_CTE = """
long AS (SELECT 'Pclass' AS attribute, CAST("Pclass" AS VARCHAR) AS value, "Survived" FROM passengers_labelled WHERE "Pclass" IS NOT NULL
         UNION ALL SELECT 'Sex', "Sex", "Survived" FROM passengers_labelled WHERE "Sex" IS NOT NULL
         UNION ALL SELECT 'Embarked', "Embarked", "Survived" FROM passengers_labelled WHERE "Embarked" IS NOT NULL)
"""

LABEL_RATE_BY_CATEGORY_SQL = "WITH" + LABEL_LONG_CTE + """
SELECT attribute, value, COUNT(*) AS n, AVG("Survived") AS survival_rate,
       CASE WHEN COUNT(*) > 1 THEN AVG("Survived") - 1.96 * STDDEV_SAMP("Survived") / SQRT(COUNT(*)) END AS ci_low,
       CASE WHEN COUNT(*) > 1 THEN AVG("Survived") + 1.96 * STDDEV_SAMP("Survived") / SQRT(COUNT(*)) END AS ci_high
FROM long GROUP BY attribute, value
"""

LABEL_CROSSTAB_SQL = "WITH" + LABEL_LONG_CTE + """
SELECT attribute, value, "Survived", COUNT(*) AS n FROM long GROUP BY attribute, value, "Survived"
"""

CLASS_DENSITY_SQL = """
WITH a AS (SELECT "Survived", "Age" FROM passengers_labelled WHERE "Age" IS NOT NULL),
st AS (SELECT "Survived", COUNT(*) AS n, STDDEV_SAMP("Age") * POW(COUNT(*), -0.2) AS h FROM a GROUP BY "Survived"),
mx AS (SELECT MAX("Age") AS mx FROM a),
g AS (SELECT CAST(i AS INTEGER) AS i, mx.mx * i / 99.0 AS x FROM range(100) t(i), mx)
SELECT st."Survived", g.i, g.x,
       SUM(EXP(-POW((g.x - a."Age") / st.h, 2) / 2) / SQRT(2 * PI())) / (st.n * st.h) AS density
FROM st JOIN a ON a."Survived" = st."Survived" CROSS JOIN g
WHERE st.n >= 2 AND st.h > 0
GROUP BY st."Survived", g.i, g.x, st.n, st.h
"""

GROUP_RATE_HISTOGRAM_SQL = """
WITH r AS (SELECT regexp_replace(split_part("Name", ',', 1), '^\\s+|\\s+$', '', 'g') AS s, AVG("Survived") AS rate
           FROM passengers_labelled GROUP BY 1)
SELECT rate AS survival_rate, COUNT(*) AS n_surnames FROM r GROUP BY rate
"""

TICKET_VALUE_COUNTS_SQL = """
SELECT "Ticket" AS ticket, COUNT(*) AS n
FROM (SELECT "Ticket" FROM passengers_labelled UNION ALL SELECT "Ticket" FROM passengers_unlabelled)
GROUP BY "Ticket"
"""
