"""The sketch-based jobs stay within their stated error of an exact brute-force answer."""

import math
import os

import pytest
from pyspark.sql import functions as F

from carelens.plans import approximate, timeliness
from carelens.plans.warehouse import warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_quantiles_are_within_rank_error(spark, root):
    accuracy = approximate.QUANTILE_ACCURACY
    got = {(r["measure_id"], r["end_date"]): r for r in approximate.approx_measure_quantiles(spark, root).collect()}
    rows = warehouse(spark, root).timely.where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull())
    values = {}
    for r in rows.select("measure_id", "end_date", "score_num").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[key]["rows"] == n
        slack = n / accuracy + 1
        for p in approximate.QUANTILES:
            v = got[key][f"p{int(round(p * 100))}"]
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            target = math.ceil(p * n)
            assert below - slack <= target <= at_or_below + slack, (key, p, v)


def test_reporting_facilities_near_exact_distinct_count(spark, root):
    wh = warehouse(spark, root)
    rows = wh.timely.where(F.col("score_num").isNotNull() & F.col("end_date").isNotNull())
    exact = (
        rows.join(wh.dim.select("facility_id", "state"), "facility_id")
        .groupBy("state", "measure_id", "end_date")
        .agg(F.count_distinct("facility_id").alias("exact"))
    )
    approx = approximate.approx_reporting_facilities(spark, root)
    cond = [exact["state"].eqNullSafe(approx["state"]), exact["measure_id"] == approx["measure_id"],
            exact["end_date"] == approx["end_date"]]
    pairs = exact.join(approx, cond, "full_outer").select("exact", "facilities").collect()
    assert pairs
    for e, a in pairs:
        assert e is not None and a is not None
        assert abs(a - e) <= max(1, 0.05 * e), (e, a)


def test_ed_percentile_within_grid_error(spark, root):
    bound = 2 / approximate.PERCENTILE_GRID + 2 / approximate.QUANTILE_ACCURACY + 1e-9
    exact = timeliness.ranked_ed_rows(warehouse(spark, root).timely, method="window")
    approx = approximate.approx_ed_percentile(spark, root)
    keys = ["facility_id", "measure_id", "score_num", "sample_num"]
    assert approx.count() == exact.count()
    joined = exact.select(*keys, "perf_percentile").join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys])
    assert joined.count() == exact.count()
    worst = joined.agg(F.max(F.abs(F.col("perf_percentile") - F.col("approx_perf_percentile")))).first()[0]
    assert worst is None or worst <= bound
