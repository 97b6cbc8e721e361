"""Shifts of results against an exhaustive search over all divisions. All scores are made up."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from carelens.plans import care_results
from tests.tables import care, write_extracts


def divisions(n):
    """All ways to cut n results into stretches of at least four."""
    yield []
    for k in range(1, n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            if all(b - a >= 4 for a, b in itertools.pairwise([0, *cuts, n])):
                yield [*cuts]


def exhaustive(scores, penalty):
    def cost(cuts):
        return sum(float(((part := np.array(scores[a:b])) - part.mean()) @ (part - part.mean())) + penalty for a, b in itertools.pairwise([0, *cuts, len(scores)]))

    costs = {tuple(cuts): cost(cuts) for cuts in divisions(len(scores))}
    least = min(costs.values())
    return [*min((cuts for cuts, c in costs.items() if c <= least + 1e-6), key=lambda cuts: (len(cuts), cuts))]


def test_cuts_match_an_exhaustive_search():
    rng = random.Random(4)
    for n in (8, 11, 17):
        rows = [[rng.choice([0, 0, 1, 5]) + 4 * (i > rng.randrange(n)) for i in range(n)] for _ in range(40)] + [[3] * n, [1] * (n // 2) + [9] * (n - n // 2)]
        penalty = np.array([rng.choice([0.0, 1.0, 6.0]) for _ in rows])
        assert care_results.best_cuts(np.array(rows, float), penalty) == [exhaustive(row, p) for row, p in zip(rows, penalty)]


def test_a_lasting_shift_is_found_and_a_single_bad_period_is_not(spark):
    periods = [dt.date(2022 + i // 4, 3 * (i % 4) + 3, 28).isoformat() for i in range(12)]
    series = {"1": [20, 21, 20, 19, 20, 41, 40, 39, 40, 41, 40, 40], "2": [20, 21, 60, 20, 19, 20, 21, 20, 20, 19, 20, 21], "3": [9, 1, 9], "4": [5] * 7}
    rows = [care(f, "M", str(score), end=end) for f, scores in series.items() for score, end in zip(scores, periods)]
    rows += [care("1", "M", "Not Available", end="2021-12-31"), care("1", "M", "7", end="")]
    found = care_results.lasting_result_shifts(spark, write_extracts({"care_measures": rows})).collect()
    steps = [(a - b) ** 2 for scores in series.values() for a, b in itertools.pairwise(scores)]
    want = exhaustive(series["1"], sum(steps) / len(steps) * math.log(12))
    assert want == [5] and exhaustive(series["2"], sum(steps) / len(steps) * math.log(12)) == []
    assert [(r.facility_id, r.shift_date.isoformat(), r.mean_before, round(r.mean_after, 9)) for r in found] == [("1", periods[5], 20.0, round(281 / 7, 9))]
