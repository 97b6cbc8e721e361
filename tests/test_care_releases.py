"""Merging releases of the timely-care extract. All rows are made up."""

import datetime as dt
from itertools import permutations

from carelens.plans import care_quality
from tests.tables import care, write_extracts


def release(day, *rows):
    when = dt.datetime(2025, 5, day, tzinfo=dt.timezone.utc)
    return [care("1", m, score, sample=sample, released_at=when) for m, score, sample in rows]


def test_releases_merge_in_any_order_and_count_once(spark, tmp_path):
    parts = [release(1, ("A", "5", "10"), ("B", "1", "1")), release(2, ("A", "Not Available", "9"), ("A", "7", "8"))]
    whole = write_extracts({"care_measures": sum(parts, [])})
    expected = sorted(map(tuple, care_quality.merge_care_releases(spark, whole).collect()))
    assert [(r[1], r[3], r[4], r[6]) for r in expected] == [("A", None, 9.0, 2), ("B", 1.0, 1.0, 1)]
    roots = [write_extracts({"care_measures": part}) for part in parts]
    for i, order in enumerate(permutations(roots)):
        for root in (*order, order[0]):
            merged = care_quality.merge_care_releases(spark, root, str(tmp_path / f"table{i}"))
        assert sorted(map(tuple, merged.collect())) == expected
