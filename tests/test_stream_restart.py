"""Streaming jobs resume after a stop: nothing is lost, doubled or overwritten by late rows."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelens.sources import parted
from carelens.streaming import ingest, upserts
from tests.tables import _table, care, facility, survey, write_extracts

T0 = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)

FACILITIES = [
    facility("A", "UT", "Acute Care Hospitals", "Proprietary", "Yes", "4"),
    facility("B", "TX", "Acute Care Hospitals", "Government - Local", "Yes", "3"),
]


def _folder_source(name, first_rows):
    root = write_extracts({"facility_info": FACILITIES})
    os.makedirs(f"{root}/{name}")
    pq.write_table(_table(name, first_rows), f"{root}/{name}/part-0.parquet")
    return root


def _add_file(root, name, index, rows):
    pq.write_table(_table(name, rows), f"{root}/{name}/part-{index}.parquet")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_survey_upsert_resumes_and_keeps_newest_release(spark):
    q = "Nurses - star rating"
    root = _folder_source(
        "survey_results",
        [
            survey("A", "H1", q, "3", "100", "2024-12-31", released_at=T1),
            survey("B", "H1", q, "4", "80", "2024-12-31", released_at=T1),
            survey("X", "H1", q, "5", "10", "2024-12-31", released_at=T1),
            survey("A", "H1", q, "2", "100", "12/31/2024", released_at=T1),
        ],
    )
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = _bag(upserts.stream_survey_upsert(spark, root, base=base))
    assert [(r[0], r[3]) for r in first] == [("A", 3), ("B", 4)]

    # A restart with no new files changes nothing.
    assert _bag(upserts.stream_survey_upsert(spark, root, base=base)) == first

    # A newer release replaces A; a late file with an older release of B does not win.
    _add_file(root, "survey_results", 1, [
        survey("A", "H1", q, "5", "120", "2024-12-31", released_at=T2),
        survey("B", "H1", q, "1", "80", "2024-12-31", released_at=T0),
    ])
    third = _bag(upserts.stream_survey_upsert(spark, root, base=base))
    assert [(r[0], r[3], r[4]) for r in third] == [("A", 5, 120), ("B", 4, 80)]


def test_survey_batch_rewrites_only_its_own_part(spark):
    q = "Nurses - star rating"
    ends = ["2023-12-31", "2024-06-30", "2024-12-31"]
    root = _folder_source("survey_results", [survey(f, "H1", q, "3", "100", end, released_at=T1) for f in "AB" for end in ends])
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = _bag(upserts.stream_survey_upsert(spark, root, base=base))
    before = parted.current_parts(spark, f"{base}/table")
    _add_file(root, "survey_results", 1, [survey("A", "H1", q, "5", "120", ends[1], released_at=T2)])
    second = _bag(upserts.stream_survey_upsert(spark, root, base=base))
    after = parted.current_parts(spark, f"{base}/table")
    assert len(first) == len(second) == 6 and len(set(second) - set(first)) == 1
    moved = [part for part in after if after[part] != before[part]]
    assert set(after) == set(before) and len(moved) == 1 and moved[0].startswith(ends[1])


def test_repeated_merge_starts_from_the_same_predecessor(spark):
    path = tempfile.mkdtemp(prefix="parts-", dir="/tmp")

    def merge(rows, version):
        changes = spark.createDataFrame(rows, "k string, n long")
        return parted.merge_parts(changes, F.substring("k", 1, 1), path, version, lambda both: both.groupBy("k").agg(F.sum("n").alias("n")))

    assert merge([("a1", 1), ("b1", 1)], 1) == ["a", "b"]
    for _ in range(2):
        assert merge([("a1", 2), ("a2", 5)], 2) == ["a"]
    assert merge([], 3) == []
    assert _bag(parted.read_parts(spark, path, "k string, n long")) == [("a1", 3), ("a2", 5), ("b1", 1)]


def test_care_ingest_appends_each_file_once(spark):
    root = _folder_source("care_measures", [care("A", "M1", "100"), care("B", "M1", "200")])
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    assert ingest.stream_care_ingest(spark, root, base=base).count() == 2
    assert ingest.stream_care_ingest(spark, root, base=base).count() == 2
    _add_file(root, "care_measures", 1, [care("A", "M2", "30")])
    rows = ingest.stream_care_ingest(spark, root, base=base)
    assert _bag(rows.select("facility_id", "measure_id", "score_num")) == [
        ("A", "M1", 100.0), ("A", "M2", 30.0), ("B", "M1", 200.0)
    ]
