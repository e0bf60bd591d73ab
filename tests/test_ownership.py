"""Owners and aircraft here are made up for the tests."""

import datetime as dt
import random

from airlake.plans.ownership import OWNER_COLUMNS, owner_at_observation, owner_groups

RECORD = "mode_s_hex_code string, cert_issue_date date, unique_id long, n_number string, name string"
SEEN = "aircraft_hex string, record_ts timestamp_ntz, filename string, file_row_number long"


def _owner_by_loop(row, records):
    def code(text):
        return None if text is None else text.strip(" ").upper()

    def low(value):
        return (value is not None, value if value is not None else 0)

    same = [r for r in records if r[0] is not None and code(r[0]) == code(row[0])]
    then = [r for r in same if r[1] and row[1] and r[1] <= row[1].date()]
    if not then:
        return (*row, None, None, None, "uncertain" if same else "unregistered")
    best = max(then, key=lambda r: (r[1], low(r[2]), low(r[3]), low(r[4])))
    return (*row, best[3], best[4], best[1], "attributed")


def test_every_observation_has_the_latest_owner_by_then(spark):
    pick = random.Random(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=n) for n in range(6)]
    codes = ["a1", "A1 ", "B2", "~a1", None, "", "C3"]
    records = [
        (pick.choice(codes[:-1]), pick.choice([*days[1:], None]), pick.choice([None, 1, 2]), pick.choice([None, "N1", "N2"]), pick.choice([None, "Ann", "Bob"]))
        for _ in range(40)
    ]
    records += records[:9] + [("D4", None, 1, "N9", "No certificate")]
    rows = [
        (pick.choice([*codes, "D4"]), pick.choice([None, *(dt.datetime.combine(d, dt.time(pick.choice([0, 23]))) for d in days)]), "f", n // 2)
        for n in range(200)
    ]
    seen, master = spark.createDataFrame(rows, SEEN), spark.createDataFrame(records, RECORD)
    wanted = sorted((_owner_by_loop(r, records) for r in rows), key=str)
    for broadcast_rows in (1000, 0):
        got = owner_at_observation(seen, master, broadcast_rows).collect()
        assert sorted(map(tuple, got), key=str) == wanted
    assert {r.status for r in owner_at_observation(seen, master.limit(0)).collect()} == {"unregistered"}


def test_owner_groups_equal_merged_sets(spark):
    pick = random.Random(5)
    names = [f"Owner {n}" for n in range(60)] + ["owner 1", " é"]
    # A chain through many records, random partners, repeats, and a record without any name.
    rows = [(f"C{n}", f"Link {n:02}", f"Link {n + 1:02}", *[None] * 4) for n in range(20)]
    rows += [(pick.choice([None, f"N{n % 9}"]), *(pick.choice(names) if pick.random() < 0.25 else None for _ in OWNER_COLUMNS)) for n in range(70)]
    rows += rows[:5] + [("N1", *[None] * 6), ("N2", "Alone", "Alone", *[None] * 4)]
    groups = []
    for _, *owners in rows:
        merged = {o for o in owners if o is not None}
        touching = [g for g in groups if g & merged]
        groups = [g for g in groups if not g & merged] + ([merged.union(*touching)] if merged else [])
    wanted = []
    for group in groups:
        aircraft = {n for n, *owners in rows if n is not None and group & set(owners)}
        wanted += [(owner, min(group), len(group), len(aircraft)) for owner in group]
    master = spark.createDataFrame(rows, "n_number string, " + ", ".join(f"{c} string" for c in OWNER_COLUMNS))
    assert sorted(map(tuple, owner_groups(master).collect())) == sorted(wanted)
    assert owner_groups(master.limit(0)).collect() == []
