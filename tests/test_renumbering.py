"""Renumbered facilities against all pairs taken one by one. All facilities are made up."""

import random
import unicodedata

from carelens.plans import publishing, renumbering, warehouse
from tests.tables import facility, write_extracts

WORDS = ["Saint", "Mary", "Mercy", "County", "General", "Valley", "Hospital", "Clínica", "North", "Lake"]


def pieces(row):
    text = "".join(c for c in ((row["facility_name"] or "") + (row["city_town"] or "")).lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    return {text[i : i + 3] for i in range(len(text) - 2)}


def one_by_one(new, old):
    pairs = []
    for n in new:
        for o in old:
            a, b = pieces(n), pieces(o)
            if n["state"] and o["state"] and n["state"].lower() == o["state"].lower() and a | b and len(a & b) / len(a | b) >= 0.6:
                pairs.append((-len(a & b) / len(a | b), n["facility_id"], o["facility_id"]))
    found, used = [], set()
    for minus, n, o in sorted(pairs):
        if n not in used and o not in used:
            used |= {n, o}
            found.append((n, o, -minus))
    return found


def test_pairs_match_all_pairs_taken_best_first(spark):
    rng = random.Random(7)

    def made(prefix, n):
        return [
            {"facility_id": f"{prefix}{i:03}", "facility_name": " ".join(rng.choices(WORDS[:5], k=rng.randint(1, 3))), "city_town": rng.choice(["X", None, "Salem"]), "state": rng.choice(["UT", "ut", "NV", None])}
            for i in range(n)
        ] + [{"facility_id": f"{prefix}x", "facility_name": "-", "city_town": None, "state": "UT"}]

    new, old = made("N", 40), made("O", 80)
    schema = "facility_id string, facility_name string, city_town string, state string"
    frames = [spark.createDataFrame([tuple(r.values()) for r in rows], schema) for rows in (new, old)]
    found = renumbering.match_best_first(renumbering.alike_facilities(*frames)).collect()
    want = one_by_one(new, old)
    assert len(want) > 15 and sorted(tuple(r) for r in found) == sorted(want)


def test_a_reopened_hospital_is_found_again(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = {tuple(r) for r in renumbering.renumbered_facilities(spark, root).collect()}
    wh = warehouse.Warehouse(spark, root)
    listed = {r[0].strip(" ") for r in wh.raw("facility_info").select("facility_id").collect()}
    current = [r.asDict() for r in publishing.changed_facilities(wh).collect()]
    want = one_by_one([r for r in current if r["facility_id"] not in listed], [r.asDict() for r in wh.dim.collect()])
    open_now = {r["facility_id"] for r in current}
    assert found == {(n, o, likeness, o in open_now) for n, o, likeness in want}


def test_no_changes_give_no_rows(spark):
    root = write_extracts({"facility_info": [facility("1", "UT", "Acute Care Hospitals", "Proprietary", "Yes", "4")]})
    assert renumbering.renumbered_facilities(spark, root).collect() == []


def test_facilities_are_not_broadcast(spark, capsys):
    rows = spark.createDataFrame([("1", "Mercy Hospital", "Salem", "UT")], "facility_id string, facility_name string, city_town string, state string")
    renumbering.alike_facilities(rows, rows).explain()
    assert "Broadcast" not in capsys.readouterr().out
