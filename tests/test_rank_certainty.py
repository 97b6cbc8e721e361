"""Rank intervals against all possible redraws of small states. All figures are made up."""

import itertools
from collections import Counter, defaultdict

from carelens.plans import certainty

STATES = {"AA": [1.0, 5.0], "BB": [3.0, 3.0, 4.0], "CC": [2.0], "DD": [5.0, 4.0, 5.0], "EE": [3.0, 3.5, 4.0]}


def all_redraws():
    """How often each state takes each rank over all possible redraws."""
    means = {s: Counter(round(sum(draw) / len(v), 4) for draw in itertools.product(v, repeat=len(v))) for s, v in STATES.items()}
    found = defaultdict(Counter)
    for drawn in itertools.product(*[m.items() for m in means.values()]):
        ways = 1
        for _, n in drawn:
            ways *= n
        for state, (mean, _) in zip(means, drawn):
            found[state][1 + sum(other > mean for other, _ in drawn)] += ways
    return found


def test_intervals_hold_the_middle_of_all_redraws(spark):
    rows = [("x", state, value) for state, values in STATES.items() for value in values]
    frame = spark.createDataFrame(rows, "outcome string, state string, value double")
    found = sorted(certainty.rank_intervals(frame).collect())
    assert sorted(certainty.rank_intervals(frame.orderBy("value").repartition(3)).collect()) == found
    exact = all_redraws()
    for r in found:
        ranks = exact[r.state]
        total = ranks.total()
        assert r.hospitals == len(STATES[r.state]) and r.rank_low <= r.rank_high
        assert sum(n for k, n in ranks.items() if k <= r.rank_low) >= 0.01 * total >= 0.2 * sum(n for k, n in ranks.items() if k < r.rank_low)
        assert sum(n for k, n in ranks.items() if k >= r.rank_high) >= 0.01 * total >= 0.2 * sum(n for k, n in ranks.items() if k > r.rank_high)
    assert {r.state: r.state_rank for r in found} == {"DD": 1, "EE": 2, "BB": 3, "AA": 4, "CC": 5}


def test_ties_share_a_rank_and_no_hospitals_give_no_rows(spark):
    schema = "outcome string, state string, value double"
    found = certainty.rank_intervals(spark.createDataFrame([("x", "AA", 2.0), ("x", "BB", 2.0), ("x", "CC", 1.0)], schema)).collect()
    assert {(r.state, r.state_rank, r.rank_low, r.rank_high) for r in found} == {("AA", 1, 1, 1), ("BB", 1, 1, 1), ("CC", 3, 3, 3)}
    assert certainty.rank_intervals(spark.createDataFrame([], schema)).count() == 0
