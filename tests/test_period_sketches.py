"""Merged period sketches against exact ranks over the same periods."""

import datetime as dt
import math
import os
import tempfile

import pytest

from carelens.plans import period_sketches
from carelens.plans.approximate import QUANTILES
from carelens.plans.warehouse import warehouse
from carelens.sources.parted import current_parts, read_parts

RANK_ERROR = 0.01


def check(row, values):
    values = sorted(values)
    n = len(values)
    assert row["rows"] == n
    for p in QUANTILES:
        value = row[f"p{round(p * 100)}"]
        below, up_to = sum(x < value for x in values), sum(x <= value for x in values)
        assert value in values and below - RANK_ERROR * n - 1 <= math.ceil(p * n) <= up_to + RANK_ERROR * n + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_years_match_exact_ranks(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    if not os.path.isdir(root):
        pytest.skip(f"no {tables} tables")
    exact = {}
    for measure, end, score in warehouse(spark, root).timely.select("measure_id", "end_date", "score_num").collect():
        if end is not None and score is not None:
            for year in (end.year, None):
                values, periods = exact.setdefault((measure, year), ([], set()))
                values.append(score)
                periods.add(end)
    found = period_sketches.score_quantiles_by_year(spark, root).collect()
    assert len(found) == len(exact)
    for row in found:
        values, periods = exact[row["measure_id"], row["year"]]
        assert row["periods"] == len(periods)
        check(row, values)


def test_later_rows_merge_into_their_period_alone(spark):
    path = tempfile.mkdtemp(prefix="sketches-", dir="/tmp")
    march, june = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    schema = "measure_id string, end_date date, score_num double"
    first = [("M", d, float(k)) for d in (march, june) for k in range(20_000)]
    later = [("M", june, float(k)) for k in range(50_000, 60_000)] + [("M", None, 1.0), (None, june, 1.0), ("M", june, None)]
    assert period_sketches.add_scores(spark.createDataFrame(first, schema), path) == ["2024-03-31", "2024-06-30"]
    before = current_parts(spark, path)
    assert period_sketches.add_scores(spark.createDataFrame(later, schema), path) == ["2024-06-30"]
    assert current_parts(spark, path)["2024-03-31"] == before["2024-03-31"]
    stored = read_parts(spark, path, period_sketches.SKETCH_SCHEMA)
    check(period_sketches.quantiles_of(stored, ["measure_id"]).first(), [s for m, d, s in first + later if m and d and s is not None])
    assert period_sketches.add_scores(spark.createDataFrame([], schema), path) == []
