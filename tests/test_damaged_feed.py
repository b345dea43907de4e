"""CSV records that do not fit their schema are set aside, and all others are kept exactly."""

from __future__ import annotations

from panelcraft.plans.sales_ingest import ingest_csv_feed

HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day\n"
# Records made up for this test, with what each should become.
RECORDS = {
    "01.01.2019,0,5,17,9.5,1.0": ("01.01.2019", 0, 5, 17, 9.5, 1.0, None),
    '"a ""b"", c\nd",0,5,17,,': ('a "b", c\nd', 0, 5, 17, None, None, None),
    '"",0,5,17,1.0,2.0': ("", 0, 5, 17, 1.0, 2.0, None),
    ",0,5,17,1.0,2.0": (None, 0, 5, 17, 1.0, 2.0, None),
    "5,133": (None,) * 6 + ("5,133",),
    "?,0,5,134,n/a,1": (None,) * 6 + ("?,0,5,134,n/a,1",),
    "01.01.2019,0,5,17,9.5,1.0,more": (None,) * 6 + ("01.01.2019,0,5,17,9.5,1.0,more",),
}


def test_damaged_records_are_set_aside(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(HEADER + "".join(f"{r}\n" for r in RECORDS), encoding="utf-8")
    got = ingest_csv_feed(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], f"{tmp_path}/out").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(2 * list(RECORDS.values()), key=repr)
    quarantine = spark.read.parquet(f"{tmp_path}/out/records/state=quarantine")
    assert {r["damaged_record"] for r in quarantine.collect()} == {r[6] for r in RECORDS.values()} - {None}
