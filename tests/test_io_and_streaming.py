"""CSV round trip of awkward text, and restartable streaming jobs."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from panelcraft.plans.dimension_io import ID_NAME_SCHEMA, export_and_reload

AWKWARD = [
    (1, 'Mall "Big", north'),
    (2, '""double"" quotes and an "unbalanced'),
    (3, "  padded  "),
    (4, "tab\tinside\t"),
    (5, "Москва ТЦ «Центр»"),
    (6, ""),
    (7, "中文（公司）"),
    (8, None),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, ID_NAME_SCHEMA)
    back = export_and_reload(df, str(tmp_path / "dims"))
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def _write_feed(folder, name, rows):
    table = pa.table({
        "date": [r[0] for r in rows], "date_block_num": pa.array([r[1] for r in rows], pa.int32()),
        "shop_id": pa.array([r[2] for r in rows], pa.int32()), "item_id": pa.array([r[3] for r in rows], pa.int64()),
        "item_price": pa.array([r[4] for r in rows], pa.float64()),
        "item_cnt_day": pa.array([r[5] for r in rows], pa.float64()),
    })
    pq.write_table(table, str(folder / name))
