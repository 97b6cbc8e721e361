"""Large extracts are dealt into parts of a bounded size, with the same results. All rows are made up."""

import glob

import pytest

from carelens.plans import care_quality, experience, warehouse
from carelens.sources import extracts
from tests.tables import care, facility, survey, write_extracts


@pytest.fixture(scope="module")
def root():
    ids = [str(i) for i in range(20)]
    return write_extracts(
        {
            "facility_info": [facility(i, "UT", "Acute Care Hospitals", "Proprietary", "Yes", "4") for i in ids[:15]],
            "survey_results": [survey(i, f"M{k}", f"Aspect {k} - star rating", str(k), "100", "2024-12-31") for i in ids for k in (1, 2, 2, 5)],
            "care_measures": [care(i, f"M{k}", str(k), end=f"202{k}-12-31") for i in ids for k in (1, 2, 2, 4)],
        }
    )


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [experience.patient_vs_overall_detail, care_quality.suppression_rate_by_state, care_quality.measure_score_trend])
def test_many_rows_are_dealt_by_facility(spark, root, monkeypatch, capsys, job):
    want = sorted(map(str, job(spark, root).collect()))
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", 5)
    dealt = job(spark, root)
    assert "REPARTITION_BY_NUM" in plan(dealt, capsys)
    assert want and sorted(map(str, dealt.collect())) == want


def test_unknown_facilities_are_counted_before_they_are_looked_up(spark, root, capsys):
    found = warehouse.foreign_key_violations(spark, root)
    text = plan(found, capsys)
    assert text.index("LeftOuter") < text.index("count(1)")
    assert {tuple(r) for r in found.collect()} == {(name, str(i), 4) for name in ("timely_care", "patient_rating") for i in range(15, 20)}


def test_csv_extracts_are_written_as_many_files(spark, root, monkeypatch, tmp_path):
    monkeypatch.setattr(extracts, "CSV_ROWS_PER_FILE", 30)
    given = extracts.read_extract(spark, root, "survey_results")
    extracts.write_csv_extract(given, str(tmp_path / "csv"))
    assert len(glob.glob(f"{tmp_path}/csv/*.csv")) >= 3
    back = extracts.stage_patient_survey(spark, str(tmp_path / "csv"))
    assert sorted(map(str, back.collect())) == sorted(map(str, given.collect()))
