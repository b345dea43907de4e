"""Travel groups against a plain search along shared tickets and cabins."""

from __future__ import annotations

import pandas as pd
import pytest

from panelcraft.plans import passengers


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_groups_match_a_plain_search(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = passengers.passenger_stack(spark, base).toPandas().merge(passengers.surname_group_band(spark, base).select("PassengerId", "Surname").toPandas())
    shared: dict[tuple, list[int]] = {}
    for r in rows.itertuples():
        shared.setdefault(("ticket", r.Ticket), []).append(r.PassengerId)
        if isinstance(r.Cabin, str):
            shared.setdefault((r.Surname, r.Cabin), []).append(r.PassengerId)
    near = {p: set() for p in rows["PassengerId"]}
    for members in shared.values():
        for p in members:
            near[p].update(members)
    group = {}
    for start in sorted(near):
        reach = [start] if start not in group else []
        while reach:
            if (p := reach.pop()) not in group:
                group[p] = start
                reach += near[p]
    rows["group_id"] = rows["PassengerId"].map(group)
    got = passengers.passenger_travel_groups(spark, base).toPandas().set_index("PassengerId")
    assert len(got) == len(rows) and got["group_size"].max() > 2
    for group_id, members in rows.groupby("group_id"):
        for r in members.itertuples():
            others = members.loc[members["PassengerId"] != r.PassengerId, "Survived"].dropna()
            g = got.loc[r.PassengerId]
            assert (g["group_id"], g["group_size"], g["n_tickets"]) == (group_id, len(members), members["Ticket"].nunique())
            assert pd.isna(g["others_rate"]) if others.empty else g["others_rate"] == pytest.approx(others.mean())
