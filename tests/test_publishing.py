"""Releases of the warehouse and loading it from CSV files. All rows are made up."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelens.plans import care_quality, publishing, ratings, reporting_views, timeliness, warehouse
from tests.tables import care, facility, survey, write_extracts

STAR = "Cleanliness - star rating"


def extracts(*surveys):
    hospitals = [facility(f, "UT", "Acute Care Hospitals", "Proprietary", "Yes", "4") for f in ("000000001", "000000002")]
    scores = [care(f, "OP_18", s, end=e) for f, s in (("000000001", "10"), ("000000002", "20")) for e in ("2024-09-30", "2024-12-31")]
    return write_extracts({"facility_info": hospitals, "survey_results": list(surveys), "care_measures": scores})


def counts(df):
    return {r[0]: r["rows"] for r in df.collect()}


def test_a_release_replaces_the_one_before_and_a_refused_one_leaves_it(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    good = survey("000000001", "A", STAR, "3", "100", "2024-12-31")
    expected = {"dim_hospital": 2, "fact_overall_rating": 2, "fact_patients_rating": 1, "fact_timely_care": 4}
    for _ in range(2):
        assert counts(publishing.publish_warehouse(spark, extracts(good), target)) == expected
    kept = {p.name for p in (tmp_path / "warehouse").iterdir()}
    with pytest.raises(publishing.KeyViolationError):
        publishing.publish_warehouse(spark, extracts(good, {**good, "patient_survey_star_rating": "5"}), target)
    assert {p.name for p in (tmp_path / "warehouse").iterdir()} == kept
    assert publishing.open_warehouse(spark, target).survey.count() == 1


def test_an_opened_warehouse_serves_views_and_reports_in_another_session(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    root = extracts(survey("000000001", "A", STAR, "3", "100", "2024-12-31"))
    publishing.publish_warehouse(spark, root, target)
    other = spark.newSession()
    opened = publishing.open_warehouse(other, target)
    expected = reporting_views.view_frames(spark, warehouse.warehouse(spark, root))
    assert {name: other.table(name).count() for name in expected} == {name: df.count() for name, df in expected.items()}
    assert ratings.rating_by_state(other, opened).collect() == ratings.rating_by_state(spark, root).collect()
    for report in (care_quality.care_value_profile, care_quality.late_release_report):
        assert sorted(report(other, opened).collect()) == sorted(report(spark, root).collect())
    plan = timeliness.ed_hospital_index(other, opened)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(end_date" in plan


def test_csv_files_load_by_header_and_malformed_records_are_set_aside(spark, tmp_path):
    files = [
        ("g1", "general_information", '\ufeff"STATE","Facility_ID","Facility Name","City/Town"\r\n\r\n"UT","1","St. ""A"",\nNorth","X"\r\n"UT","2"\r\n'),
        ("g2", "general_information", "Facility ID,Facility Name,State,Hospital overall rating,City/Town\n3,C,UT,5,Y\n"),
        ("p1", "patient_survey", f"Facility ID,HCAHPS Measure ID,HCAHPS Question,Patient Survey Star Rating,End Date\n1,A,{STAR},4,2024-12-31\n1,B,{STAR},,2024-12-31\n"),
        ("t1", "timely_care", "Measure ID,Facility ID,Score,End Date\nM,1,7,2024-12-31\nM,1,7,2024-12-31\nM,1,x,\nM,1,7,2024-12-31,extra\n"),
        ("t2", "timely_care", ""),
    ]
    when = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    rows = [{"file_name": n, "extract_name": k, "published_at": when, "content": c} for n, k, c in files]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "published_files.parquet")
    loaded = publishing.load_published_files(spark, str(tmp_path), str(tmp_path / "out")).orderBy("facility_id").collect()
    found = [(r.facility_id, r.facility_name, r.city_town, r.overall_rating, r.survey_rows, r.rated_rows, r.care_rows, r.scored_rows) for r in loaded]
    assert found == [("1", 'St. "A",\nNorth', "X", None, 2, 1, 3, 2), ("3", "C", "Y", 5, 0, 0, 0, 0)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_records"))
    assert sorted((r.file_name, r.record_no, r.malformed) for r in rejected.collect()) == [
        ("g1", 2, '["UT", "2"]'),
        ("t1", 4, '["M", "1", "7", "2024-12-31", "extra"]'),
    ]
