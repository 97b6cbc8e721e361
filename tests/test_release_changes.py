"""Facility changes as releases of their own, and what differs between releases. All rows are made up."""

import datetime as dt

import pytest

from carelens.plans import publishing, release_changes, timeliness, warehouse
from tests.tables import care, facility, survey, write_extracts

STAR = "Cleanliness - star rating"


def hospital(fid, rating="4", **extra):
    return facility(fid, "UT", "Acute Care Hospitals", "Proprietary", "Yes", rating, **extra)


def change(fid, kind, day, **extra):
    return hospital(fid, change_kind=kind, updated_at=dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), **extra)


def extracts():
    return write_extracts({
        "facility_info": [hospital("1"), hospital("2"), hospital("3")],
        "facility_updates": [change("1", "close", 2), change("3", "update", 3, rating="2", city_town="NEW"), change("3", "update", 1, rating="5"), change("9", "open", 1)],
        "survey_results": [survey(f, "A", STAR, "3", "100", "2024-12-31") for f in ("1", "2", "9")],
        "care_measures": [care(f, "OP_18", "10") for f in ("1", "2", "9")],
    })


def test_changes_become_a_release_whose_tables_fit(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    found = publishing.publish_facility_updates(spark, extracts(), target).collect()
    assert sorted((r.facility_id, r.city_town, r.overall_rating, r.survey_rows) for r in found) == [("2", "CITY", 4, 1), ("3", "NEW", 2, 0), ("9", "CITY", 4, 1)]
    opened = publishing.open_warehouse(spark, target)
    publishing._refuse_broken_keys(opened)
    assert opened.timely.count() == 3 and publishing.publish_changes(spark, target) == 1
    assert {r.facility_id for r in timeliness.ed_hospital_index(spark, opened).collect()} == {"2", "9"}
    assert {r.facility_id for r in publishing.apply_facility_updates(spark, opened).collect()} == {"2", "3", "9"}
    # The care rows and the raw text stay in the first release.
    assert publishing.releases_in_use(spark, target) == [0, 1] and not (tmp_path / "warehouse" / "v=1" / "extracts").exists()
    assert publishing.open_warehouse(spark, target, version=0).dim.count() == 3

    changes = {tuple(r) for r in release_changes.compare_releases(spark, target, 0, 1).collect()}
    assert changes == {
        ("dim_hospital", "1", "removed", None), ("dim_hospital", "9", "added", None), ("dim_hospital", "3", "changed", "city_town"),
        ("fact_overall_rating", "1", "removed", None), ("fact_overall_rating", "9", "added", None), ("fact_overall_rating", "3", "changed", "overall_rating"),
        ("fact_patients_rating", "1|A|2024-12-31", "removed", None), ("fact_patients_rating", "9|A|2024-12-31", "added", None),
    }
    other_way = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in release_changes.compare_releases(spark, target, 1, 0).collect()} == {(t, k, other_way[c], names) for t, k, c, names in changes}
    assert release_changes.compare_releases(spark, target, 1, 1).count() == 0


def test_changed_survey_holds_what_its_dimension_calls_for(spark, tmp_path):
    target, root = str(tmp_path / "warehouse"), write_extracts({
        "facility_info": [hospital("1"), hospital("2"), hospital("3"), hospital("3", city_town="OTHER")],
        "facility_updates": [change("1", "close", 2), change("3", "update", 3), change("9", "open", 1)],
        "survey_results": [survey(f, m, STAR, "3", "100", end) for f in ("1", "2", "3", "8", "9") for m, end in (("A", "2024-12-31"), ("A", "2024-12-31"), ("B", "2023-12-31"), ("B", "soon"))],
    })
    publishing.publish_facility_updates(spark, root, target)
    opened = publishing.open_warehouse(spark, target)
    anew = warehouse.Warehouse(spark, root, dim=opened.dim).survey
    assert sorted(map(str, opened.survey.collect())) == sorted(map(str, anew.collect()))
    assert sorted(r.facility_id for r in opened.survey.collect()) == ["2", "2", "3", "3", "9", "9"]


def test_only_rows_near_a_change_are_compared(spark):
    old = spark.range(400_000).selectExpr("id % 20 AS facility_id", "id AS measure_id", "0 AS score")
    compared = release_changes.unequal_ranges(old, old.where("facility_id <> 3"), ("facility_id", "measure_id"))
    assert [tuple(r) for r in compared.groupBy("facility_id", "_is_new").count().collect()] == [(3, False, 20_000)]


def test_a_run_that_fails_half_way_leaves_the_release_before(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "warehouse")
    publishing.publish_warehouse(spark, extracts(), target)

    def fail(warehouse):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publishing, "_refuse_broken_keys", fail)
    with pytest.raises(RuntimeError):
        publishing.publish_changes(spark, target)
    assert {p.name for p in (tmp_path / "warehouse").iterdir()} == {"v=0"}
    assert {r.facility_id for r in publishing.open_warehouse(spark, target).dim.collect()} == {"1", "2", "3"}


def test_repeated_rows_and_values_that_change_places_are_told_apart(spark):
    schema = "id long, a string, b string"
    old = spark.createDataFrame([(1, None, "x"), (2, "y", "y"), (2, "z", "z"), (3, "q", None)], schema)
    new = spark.createDataFrame([(1, "x", None), (2, "z", "z"), (2, "y", "y"), (3, "q", None)], schema)
    for ranges in (1, 1 << 16):
        assert [tuple(r) for r in release_changes.differing_rows(old, new, ("id",), ranges).collect()] == [("1", "changed", "a,b")]
