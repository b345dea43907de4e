"""Passenger feature derivation: titles, family and ticket groups, imputation,
family outcome rules and encodings.

Group sizes (tickets, surnames) and group statistics are computed as small
aggregates joined back on their key rather than as windows: an aggregate is
reduced map-side and the join back can be split by AQE when one key is hot,
whereas a window would force every row of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.numeric import band
from panelcraft.functions.text import extract_surname, extract_title, first_char_or
from panelcraft.sources.tables import read_table

ID, LABEL = "PassengerId", "Survived"
COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
           "Ticket", "Fare", "Cabin", "Embarked"]

# Honorific -> title group; anything else maps to NULL.
TITLE_GROUPS = {
    "Capt": "Officer", "Col": "Officer", "Major": "Officer", "Dr": "Officer", "Rev": "Officer",
    "Don": "Royalty", "Sir": "Royalty", "the Countess": "Royalty", "Dona": "Royalty", "Lady": "Royalty",
    "Mme": "Mrs", "Ms": "Mrs", "Mrs": "Mrs",
    "Mlle": "Miss", "Miss": "Miss",
    "Mr": "Mr",
    "Master": "Master", "Jonkheer": "Master",
}

# Survival-oriented bands as inclusive (low, high, label) ranges.
FAMILY_SIZE_BANDS = [(1, 1, 1), (2, 4, 2), (5, 7, 1), (8, 1 << 30, 0)]
TICKET_COUNT_BANDS = [(1, 1, 1), (2, 4, 2), (5, 8, 1), (9, 1 << 62, 0)]
SURNAME_COUNT_BANDS = [(1, 1, 1), (2, 3, 2), (4, 8, 1), (9, 1 << 62, 0)]

# Default fills of the passenger feature table.
DEFAULT_PORT = "C"
UNKNOWN_DECK = "U"
FARE_SEGMENT = (3, "S")  # (class, port) whose mean fare fills missing fares

# Rewrites applied to unlabelled members of families in the outcome sets.
SURVIVED_FAMILY_REWRITE = ("female", 5.0, "Miss")
DEAD_FAMILY_REWRITE = ("male", 60.0, "Mr")


def load_passengers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "passengers_labelled"),
        read_table(spark, base_dir, "passengers_unlabelled"),
    )


def stack(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Both tables in one; a NULL label marks the rows to classify."""
    return labelled.unionByName(unlabelled, allowMissingColumns=True).select(*COLUMNS)


def title_group(raw_title: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in TITLE_GROUPS.items() for x in kv])
    return F.try_element_at(mapping, raw_title)


def with_titles(df: DataFrame) -> DataFrame:
    return df.withColumn("raw_title", extract_title(F.col("Name"))).withColumn(
        "Title", title_group(F.col("raw_title"))
    )


def with_family(df: DataFrame) -> DataFrame:
    size = (F.col("SibSp") + F.col("Parch") + 1).cast("int")
    return df.withColumn("FamilySize", size).withColumn(
        "FamilyLabel", band(F.col("FamilySize"), FAMILY_SIZE_BANDS).cast("int")
    )


def _attach_group_size(df: DataFrame, key: str, count_col: str) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return df.join(counts, key, "left")


def with_ticket_group(df: DataFrame) -> DataFrame:
    df = _attach_group_size(df, "Ticket", "TicketCount")
    return df.withColumn("TicketGroup", band(F.col("TicketCount"), TICKET_COUNT_BANDS).cast("int"))


def with_surname_group(df: DataFrame) -> DataFrame:
    df = df.withColumn("Surname", extract_surname(F.col("Name")))
    df = _attach_group_size(df, "Surname", "FamilyGroup")
    return df.withColumn("SurnameGroupLabel", band(F.col("FamilyGroup"), SURNAME_COUNT_BANDS).cast("int"))


def with_deck(df: DataFrame) -> DataFrame:
    return df.withColumn("Deck", first_char_or(F.col("Cabin"), UNKNOWN_DECK))


def impute_age_by_group(df: DataFrame, keys=("Pclass", "Sex", "Title")) -> DataFrame:
    """Missing Age <- mean known Age of the (class, sex, title) group; NULL keys form no group."""
    known = df.where(F.col("Age").isNotNull())
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    means = known.groupBy(*keys).agg(F.avg("Age").alias("_group_age"))
    return df.join(means, list(keys), "left").withColumn(
        "Age", F.coalesce(F.col("Age"), F.col("_group_age"))
    ).drop("_group_age")


def impute_fare_port(df: DataFrame, statistic: str = "mean") -> DataFrame:
    """Missing port <- 'C'; missing fare <- the mean (or exact median, with
    ``statistic="median"``) fare of the (class 3, port S) segment."""
    pclass, port = FARE_SEGMENT
    segment = df.where((F.col("Pclass") == pclass) & (F.col("Embarked") == port))
    stat = {"mean": F.avg, "median": F.median}[statistic]
    seg_fare = segment.agg(stat("Fare")).first()[0]
    return (
        df.withColumn("Fare", F.coalesce(F.col("Fare"), F.lit(seg_fare).cast("double")))
        .withColumn("Embarked", F.coalesce(F.col("Embarked"), F.lit(DEFAULT_PORT)))
    )


def family_outcome_sets(df: DataFrame) -> DataFrame:
    """Surnames (of groups of two or more) whose labelled women and children did
    not all survive (dead set) or whose labelled adult men include a survivor
    (survived set).  Needs Surname and FamilyGroup."""
    women_children = (F.col("Sex") == "female") | (F.col("Age") <= 12)
    men = (F.col("Sex") == "male") & (F.col("Age") > 12)
    rates = (
        df.where((F.col("FamilyGroup") >= 2) & F.col(LABEL).isNotNull())
        .groupBy("Surname")
        .agg(
            F.avg(F.when(women_children, F.col(LABEL))).alias("rate_w"),
            F.avg(F.when(men, F.col(LABEL))).alias("rate_m"),
        )
    )
    return rates.select(
        "Surname",
        F.coalesce(F.col("rate_w") < 1, F.lit(False)).alias("in_dead_set"),
        F.coalesce(F.col("rate_m") > 0, F.lit(False)).alias("in_survived_set"),
    ).where(F.col("in_dead_set") | F.col("in_survived_set"))


def apply_family_override(df: DataFrame, sets: DataFrame) -> DataFrame:
    """Rewrite Sex, Age and Title of unlabelled members of flagged families.
    The survived set wins over the dead set; labelled rows never change."""
    joined = df.join(sets, "Surname", "left")
    unlabelled = F.col(LABEL).isNull()
    surv = unlabelled & F.coalesce(F.col("in_survived_set"), F.lit(False))
    dead = unlabelled & F.coalesce(F.col("in_dead_set"), F.lit(False)) & ~surv
    s_sex, s_age, s_title = SURVIVED_FAMILY_REWRITE
    d_sex, d_age, d_title = DEAD_FAMILY_REWRITE
    return (
        joined.withColumn("Sex", F.when(surv, s_sex).when(dead, d_sex).otherwise(F.col("Sex")))
        .withColumn("Age", F.when(surv, s_age).when(dead, d_age).otherwise(F.col("Age")))
        .withColumn("Title", F.when(surv, s_title).when(dead, d_title).otherwise(F.col("Title")))
        .drop("in_dead_set", "in_survived_set")
    )


def any_member_flags(df: DataFrame) -> DataFrame:
    """Surnames where some labelled woman of a family of two or more died, or some
    labelled man survived.  Needs Surname and FamilySize."""
    labelled = df.where(F.col(LABEL).isNotNull() & F.col("Surname").isNotNull())
    female_died = (F.col("Sex") == "female") & (F.col("FamilySize") >= 2) & (F.col(LABEL) == 0)
    male_survived = (F.col("Sex") == "male") & (F.col(LABEL) == 1)
    flags = labelled.groupBy("Surname").agg(
        F.bool_or(F.coalesce(female_died, F.lit(False))).alias("female_died"),
        F.bool_or(F.coalesce(male_survived, F.lit(False))).alias("male_survived"),
    )
    return flags.where(F.col("female_died") | F.col("male_survived"))


def derived_passengers(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Stacked passengers with every derived column, before imputation."""
    df = stack(labelled, unlabelled)
    df = with_titles(df)
    df = with_family(df)
    df = with_ticket_group(df)
    df = with_surname_group(df)
    return with_deck(df)


FEATURE_COLUMNS = ["Pclass", "Sex", "Age", "Fare", "Embarked", "Title", "FamilyLabel", "Deck", "TicketGroup"]
CATEGORICAL = ["Sex", "Embarked", "Title", "Deck"]


def passenger_features(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Model features per passenger: titles, families, tickets, decks, imputed age,
    fare and port, then the family outcome rewrite of unlabelled rows (the
    outcome sets are judged on the ages as given, before imputation)."""
    df = derived_passengers(labelled, unlabelled)
    sets = family_outcome_sets(df)
    df = impute_age_by_group(df)
    df = impute_fare_port(df)
    df = apply_family_override(df, sets)
    return df.select(ID, LABEL, *FEATURE_COLUMNS)


def _held_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(PassengerId, column, held): the value of each categorical column as its own row."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("held")) for c in cols]
    return df.select(ID, F.explode(F.array(*pairs)).alias("_p")).select(ID, "_p.column", "_p.held")


def category_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values of each categorical column.

    For columns that become one matrix column per value, such as titles and decks.
    """
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in _held_values(df, cols).where("held is not null").select("column", "held").distinct().collect():
        levels[r["column"]].append(r["held"])
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_columns(levels: dict[str, list[str]]) -> list[Column]:
    """One 0/1 column per level, named '<column>_<level>'; NULL gives 0 everywhere."""
    return [
        F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}")
        for c, vs in levels.items()
        for v in vs
    ]


def one_hot_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(PassengerId, feature, value) rows: one per passenger and level of each column.

    The levels stay a table that is joined by column, so a column may have any number.
    """
    held = _held_values(df, cols)
    levels = held.where("held is not null").select("column", F.col("held").alias("level")).distinct()
    return held.join(levels, "column").select(
        ID,
        F.concat_ws("_", "column", "level").alias("feature"),
        F.coalesce((F.col("held") == F.col("level")).cast("int"), F.lit(0)).alias("value"),
    )


def population_scale(df: DataFrame, cols: list[str], fit_on: DataFrame) -> DataFrame:
    """(x - mean) / population deviation, fitted on ``fit_on``; a deviation of 0 becomes 1."""
    stats = fit_on.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    out = df
    for c in cols:
        mean, dev = stats[f"m_{c}"], stats[f"s_{c}"]
        dev = 1.0 if dev is None or dev == 0 else dev
        out = out.withColumn(c, (F.col(c).cast("double") - F.lit(mean).cast("double")) / F.lit(dev))
    return out


def anova_f_scores(df: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """One-way ANOVA F of each numeric feature against a two-class label.

    Long format (feature, x, y) so each feature uses its own non-NULL rows;
    the within-class sum of squares is taken around the class means in a second
    pass rather than from raw power sums, so a constant feature gives exactly 0.
    """
    long = df.select(
        F.col(label).alias("y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                            for f in features])).alias("_p"),
    ).select("_p.feature", "_p.x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    # An average of equal values can be off by a rounding error; a constant class is its own mean.
    mean = F.when(F.min("x") == F.max("x"), F.min("x")).otherwise(F.avg("x"))
    cls = long.groupBy("feature", "y").agg(F.count(F.lit(1)).alias("n_c"), mean.alias("mean_c"))
    tot = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"))
    cls_b = F.broadcast(cls)
    ssw = long.join(cls_b, ["feature", "y"]).groupBy("feature").agg(
        F.sum(F.pow(F.col("x") - F.col("mean_c"), 2)).alias("ssw")
    )
    ssb = cls.join(F.broadcast(tot), "feature").groupBy("feature").agg(
        F.sum(F.col("n_c") * F.pow(F.col("mean_c") - F.col("mean"), 2)).alias("ssb"),
        F.first("n").alias("n"),
    )
    scores = ssb.join(ssw, "feature").select(
        "feature",
        F.when((F.col("ssw") > 0) & (F.col("n") > 2), F.col("ssb") / (F.col("ssw") / (F.col("n") - 2))).alias("f_score"),
    )
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(scores, "feature", "left")
