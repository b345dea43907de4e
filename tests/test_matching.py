"""Name matching, one-hot levels and reuse of a stored panel, on small rows."""

from __future__ import annotations

import random

from panelcraft.operators.buildings import AGE_BANDS
from panelcraft.operators.passengers import one_hot_long
from panelcraft.plans.buildings import company_name_suggestions, company_report_match, match_report_by_name, suggest_names


def test_a_name_written_alike_wins_over_its_other_spellings(spark):
    bands = ", ".join(f"{n} long" for n, _, _ in AGE_BANDS)
    zeros = [0] * len(AGE_BANDS)
    report = spark.createDataFrame([(1, "甲(乙)", *zeros), (2, "甲（乙）", *zeros)], f"company_id long, company_name string, {bands}")
    names = spark.createDataFrame([("甲(乙)",), ("甲（乙）",), (" 甲（乙）",), ("丙",), (None,)], "tmp string")
    got = sorted((str(r["tmp"]), r["company_id"] or 0, r["match"]) for r in match_report_by_name(report, names).collect())
    assert got == sorted([
        ("甲(乙)", 1, "exact"), ("甲（乙）", 2, "exact"),
        (" 甲（乙）", 1, "normalised"), (" 甲（乙）", 2, "normalised"),
        ("丙", 0, "none"), ("None", 0, "none"),
    ])


def test_every_directory_entry_gets_its_counts(spark, tmp_path):
    tables = {
        "companies": ([(1, 10, "甲（乙） "), (2, 20, "丙丁")], "id long, company_id long, company_name string"),
        "buildings": ([(1, 10, "2015"), (2, 20, "1999"), (3, 20, "1998年")], "building_id long, PID long, FD_VALUE string"),
        "company_directory": (
            [(0, "总", "丙丁"), (1, None, "丙 丁"), (2, None, "丙丁"), (3, None, "　甲(乙)"), (4, None, "戊")],
            "entry_id long, tmp string, company_name string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = company_report_match(spark, str(tmp_path)).orderBy("entry_id").collect()
    assert [(r["entry_id"], r["superior"], r["company_id"], r["year_10"], r["year_30"], r["match"]) for r in got] == [
        (0, "总", 20, 0, 2, "exact"), (1, None, 20, 0, 2, "normalised"), (2, None, 20, 0, 2, "exact"),
        (3, None, 10, 1, 0, "normalised"), (4, None, None, None, None, "none"),
    ]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def nearest(name: str, known: list[tuple[int, str]]) -> tuple:
    distance, i, other = min((edits(name, other), i, other) for i, other in known)
    return (i, other, distance) if distance <= 2 else (None, None, None)


def test_suggested_names_are_the_nearest_of_all(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("甲乙ab😀 ", k=rng.randint(0, 6)))
    known = [(i, word()) for i in range(60)] + [(99, "甲乙"), (98, "甲乙")]
    wanted = sorted({word() for _ in range(80)} | {"", "a", "甲乙丙", "bbbbbbbbbbbb"})
    names = spark.createDataFrame([(x,) for x in [*wanted, *wanted[:5], None]], "name string")
    got = suggest_names(names, spark.createDataFrame([*known, (7, None)], "id long, name string")).collect()
    expected = {x: nearest(x, known) for x in wanted}
    assert len(got) == len({r["name"] for r in got})
    assert {r["name"]: (r["suggested_id"], r["suggested_name"], r["distance"]) for r in got} == {x: r for x, r in expected.items() if r[0] is not None}


def test_entries_without_an_exact_match_get_suggestions(spark, data_root):
    base = f"{data_root}/sf0.01"
    companies = [(r["id"], r["company_name"]) for r in spark.read.parquet(f"{base}/companies.parquet").collect()]
    names = {name for _, name in companies}
    entries = [r for r in spark.read.parquet(f"{base}/company_directory.parquet").collect() if r["company_name"] not in names]
    got = company_name_suggestions(spark, base).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((r["entry_id"], r["company_name"], *nearest(r["company_name"], companies)) for r in entries), key=str)
    assert any(r["distance"] for r in got)


def test_one_hot_covers_every_level_and_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, None, "x")], "PassengerId long, Sex string, Deck string")
    got = {(r["PassengerId"], r["feature"]): r["value"] for r in one_hot_long(df, ["Sex", "Deck"]).collect()}
    ones = {(1, "Sex_a"), (2, "Sex_b"), (2, "Deck_x"), (3, "Deck_x")}
    assert got == {(i, f): int((i, f) in ones) for i in (1, 2, 3) for f in ("Sex_a", "Sex_b", "Deck_x")}
