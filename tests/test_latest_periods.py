"""Latest-period rules, changes between two runs, and sources kept apart. All rows are made up."""

import datetime as dt

from carelens.plans import care_quality, experience, publishing, warehouse
from tests.tables import care, facility, survey, write_extracts

STAR = "Cleanliness - star rating"


def hospital(fid, **extra):
    return facility(fid, "UT", "Acute Care Hospitals", "Proprietary", "Yes", "4", **extra)


def change(fid, kind, day, **extra):
    return hospital(fid, change_kind=kind, updated_at=dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc), **extra)


def test_a_facility_added_between_two_runs_appears(spark, tmp_path):
    target = str(tmp_path / "dim_hospital")
    changes = [change("000000001", "close", 2), change("000000009", "open", 1)]
    first = write_extracts({"facility_info": [hospital("000000001"), hospital("000000002")], "facility_updates": changes})
    ids = lambda root: sorted(r.facility_id for r in publishing.apply_facility_updates(spark, root, target).collect())
    assert ids(first) == ["000000002", "000000009"]
    written = {p.name for p in (tmp_path / "dim_hospital").iterdir()}
    assert ids(first) == ["000000002", "000000009"]
    assert {p.name for p in (tmp_path / "dim_hospital").iterdir()} == written, "an unchanged rerun writes nothing"
    later = write_extracts({"facility_info": [hospital(f"00000000{i}") for i in (1, 2, 3)], "facility_updates": changes})
    assert ids(later) == ["000000002", "000000003", "000000009"]


def test_two_sources_in_one_session_stay_apart(spark):
    roots = [write_extracts({"facility_info": [hospital(f)]}) for f in ("000000001", "000000002")]
    built = [warehouse.build_hospital_dimension(spark, warehouse.warehouse(spark, root)) for root in roots]
    assert [[r.facility_id for r in dim.collect()] for dim in built] == [["000000001"], ["000000002"]]


def test_aspect_pairs_without_a_common_facility_are_listed(spark):
    rows = [survey("000000001", "A", STAR, "3", "100", "2024-12-31"), survey("000000002", "B", STAR, "4", "100", "2024-12-31")]
    root = write_extracts({"facility_info": [hospital("000000001"), hospital("000000002")], "survey_results": rows})
    assert [tuple(r) for r in experience.survey_aspect_correlations(spark, root).collect()] == [("A", "B", 0, None)]


def test_a_wholly_suppressed_newest_period_gives_no_older_rows(spark):
    rated = [survey(f, m, STAR, "3", "100", "2024-09-30") for f in ("000000001", "000000002") for m in "AB"]
    scores = [care(f"0000000{i:02}", "M", "10" if i else "900", end="2024-09-30") for i in range(20)]
    root = write_extracts(
        {
            "facility_info": [hospital("000000001"), hospital("000000002")],
            "survey_results": [*rated, survey("000000001", "A", STAR, "Not Available", "100", "2024-12-31")],
            "care_measures": [*scores, care("000000001", "M", "Not Available")],
        }
    )
    assert experience.survey_aspect_correlations(spark, root).count() == 0
    assert care_quality.measure_score_outliers(spark, root).count() == 0
