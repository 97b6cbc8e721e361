"""CSV staging keeps every field exactly, including the awkward ones."""

import datetime as dt

from carelens.sources import read_csv_extract, stage_timely_care, write_csv_extract
from tests.tables import care, write_extracts


def test_csv_round_trip_keeps_awkward_fields(spark):
    # Made-up rows for the test: commas, quotes, line breaks, padding, blanks and NULLs.
    rows = [
        care("A1", "ED_1", "12", measure_name='Time, "median"', end_date="2024-12-31\r\n"),
        care(" B2 ", "ED_2", "", measure_name="two\nlines", sample=None),
        care("C3", "ED_3", "Not Available", measure_name="  padded  ",
             released_at=dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)),
    ]
    root = write_extracts({"care_measures": rows})
    source = spark.read.parquet(f"{root}/care_measures.parquet")
    folder = f"{root}/csv/care_measures"
    write_csv_extract(source, folder)
    staged = stage_timely_care(spark, folder)
    assert staged.columns == source.columns
    assert sorted(staged.collect(), key=repr) == sorted(source.collect(), key=repr)


def test_csv_headers_are_matched_by_name(spark, tmp_path):
    # A hand-written file whose headers differ in case, spacing and order.
    path = tmp_path / "facility.csv"
    path.write_text(
        'Hospital Overall Rating,State,"Facility ID",Facility Name\n'
        '"4","UT","F1","Hospital, One"\n'
    )
    staged = read_csv_extract(spark, str(path), "facility_info")
    row = staged.select("facility_id", "facility_name", "state", "hospital_overall_rating", "city_town").first()
    assert tuple(row) == ("F1", "Hospital, One", "UT", "4", None)
