"""Peer percentiles against SQL's own percent rank, and plans that don't sort every row."""

import random

from carelens.operators import group_stats, peer_percentile


def test_percentiles_of_wholly_different_and_tied_values_equal_percent_rank(spark):
    rng = random.Random(5)
    values = [*range(-500, 2000), *(rng.uniform(-3, 3) for _ in range(500)), 0.0, 0.0, 1e12, -1e12, 7, 7, 7]
    rows = [("M", float(v)) for v in values] + [(None, 1.0), (None, 2.0), ("lone", 3.0)]
    df = spark.createDataFrame(rows, "measure string, score double")
    for invert in (False, True):
        found = [sorted(map(str, peer_percentile(df, ["measure"], "score", invert=invert, size="n", method=m).collect())) for m in ("counts", "window")]
        assert found[0] == found[1]


def test_no_window_holds_a_whole_measure(spark):
    df = spark.createDataFrame([("M", 1.0)], "measure string, score double")
    plan = peer_percentile(df, ["measure"], "score")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_cnt" not in line or "_range" in line for line in windows)


def test_group_labels_need_no_sorted_aggregate(spark):
    df = spark.createDataFrame([("a", "old", 1.0), ("a", "new", 3.0), ("b", None, 2.0)], "k string, name string, v double")
    stats = group_stats(df, ["k"], "v", label="name")
    assert sorted(map(tuple, stats.collect())) == [("a", 2, "old", 2.0, 1.41), ("b", 1, None, 2.0, None)]
    assert "SortAggregate" not in stats._jdf.queryExecution().executedPlan().toString()
