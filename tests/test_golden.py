"""Hand-computed cases: five facilities, a few survey rows and eight ED scores."""

import datetime as dt

import pytest

from carelens.plans import care_quality, experience, ratings, timeliness, warehouse
from tests.tables import care, facility, survey, write_extracts

FACILITIES = [
    facility("A", "UT", "Acute Care Hospitals", "Voluntary non-profit - Private", "Yes", "5"),
    facility("B", "UT", "Acute Care Hospitals", "Government - Local", "Yes", "2"),
    facility("C", "TX", "Critical Access Hospitals", "Voluntary non-profit - Church", "No", "3"),
    facility("D", None, "Acute Care Hospitals", "Voluntary non-profit - Other", "", "4"),
    facility("E", "TX", "Critical Access Hospitals", "Government - State", "Yes", "Not Available"),
]

SURVEYS = [
    survey("A", "H1", "Nurses - star rating", "2", "100", "2024-12-31"),
    survey("B", "H1", "Nurses - star rating", "4", "50", "2024-12-31"),
    survey("C", "H1", "Nurses - star rating", "5", "", "2024-12-31"),
    survey("D", "H1", "Nurses - star rating", "Not Available", "Not Available", "2025-03-31"),
    survey("A", "H2", "Quiet - star rating", "3", "100", "2024-09-30"),
    survey("B", "H2", "Quiet - star rating", "4", "50", "2024-09-30"),
    survey("A", "H2", "Quiet - star rating", "1", "100", "2023-12-31"),
]

ED = [
    care("A", "M1", "100"),
    care("B", "M1", "200"),
    care("C", "M1", "200"),
    care("D", "M1", "300"),
    care("X", "M1", "400"),
    care("A", "M2", "30"),
    care("C", "M2", "10"),
    care("C", "M3", "5"),
]


def rows(df, *cols):
    selected = df.select(*cols) if cols else df
    return [tuple(r) for r in selected.collect()]


def bag(df, *cols):
    return sorted(rows(df, *cols), key=repr)


@pytest.fixture(scope="module")
def root():
    return write_extracts({"facility_info": FACILITIES, "survey_results": SURVEYS, "care_measures": ED})


def with_ed(extra=(), transform=None):
    ed = [dict(r) for r in ED] + list(extra)
    if transform:
        ed = [transform(dict(r)) for r in ed]
    return write_extracts({"facility_info": FACILITIES, "survey_results": SURVEYS, "care_measures": ed})


# ---------------------------------------------------------------- ratings


def test_rating_distribution(spark, root):
    assert rows(ratings.rating_distribution(spark, root)) == [(2, 1), (3, 1), (4, 1), (5, 1)]


def test_rating_by_state_keeps_null_state(spark, root):
    assert rows(ratings.rating_by_state(spark, root)) == [(None, 1, 4.0), ("UT", 2, 3.5), ("TX", 1, 3.0)]


def test_rating_by_ownership(spark, root):
    assert rows(ratings.rating_by_ownership(spark, root)) == [("Nonprofit", 3, 4.0), ("Government", 1, 2.0)]


def test_type_ownership_threshold_and_view(spark, root):
    assert rows(ratings.rating_by_type_ownership(spark, root)) == []
    cells = bag(ratings.rating_by_type_ownership_all(spark, root))
    assert len(cells) == 3
    assert ("Acute Care", "Nonprofit", 2, 4.5) in cells


def test_rating_by_emergency_services(spark, root):
    assert rows(ratings.rating_by_emergency_services(spark, root)) == [(True, 2, 3.5), (False, 1, 3.0), (None, 1, 4.0)]


def test_national_kpi_and_extremes(spark, root):
    assert rows(ratings.national_rating_kpi(spark, root)) == [(4, 3.5)]
    assert bag(ratings.rating_state_extremes(spark, root)) == sorted(
        [("top", "UT", 3.5), ("bottom", "TX", 3.0)], key=repr
    )


def test_rating_spread_by_state(spark, root):
    # UT rates 5 and 2: mean 3.5, sample deviation sqrt(4.5) = 2.12.
    assert rows(ratings.rating_spread_by_state(spark, root)) == [
        ("UT", 2, 3.5, 2.12, 2, 5),
        (None, 1, 4.0, None, 4, 4),
        ("TX", 1, 3.0, None, 3, 3),
    ]


def test_category_groups_first_rule_wins(spark):
    facilities = [
        facility("G1", "UT", "ACUTE CARE HOSPITALS", "Government - Federal", "Yes", "3"),
        facility("G2", "UT", "Critical Access Hospitals", "Physician", "Yes", "3"),
        facility("G3", "UT", "Childrens", "Proprietary", "No", "3"),
        facility("G4", "UT", None, "Tribal", "No", "3"),
    ]
    folder = write_extracts({"facility_info": facilities})
    # Federal government ownership meets the veterans/federal rule before the government one.
    assert bag(warehouse.category_groups(spark, folder)) == [
        ("G1", "ACUTE CARE HOSPITALS", "Government - Federal", "Acute Care", "Veterans/Federal"),
        ("G2", "Critical Access Hospitals", "Physician", "Critical Access", "Physician-Owned"),
        ("G3", "Childrens", "Proprietary", "Other", "For-Profit"),
        ("G4", None, "Tribal", "Other", "Other"),
    ]


# ---------------------------------------------------------------- surveys


def test_mismatch_flags(spark, root):
    got = bag(
        experience.patient_rating_mismatch(spark, root),
        "facility_id", "avg_patient_rating", "total_completed_surveys", "rows_included", "mismatch_flag",
    )
    assert got == [
        ("A", 2.0, 27, 3, "High overall / Low patient"),
        ("B", 4.0, 9, 2, "Low overall / High patient"),
        ("C", 5.0, None, 1, "Large gap (>= 1.5 stars)"),
        ("D", None, None, 1, "Aligned / moderate gap"),
    ]


def test_mismatch_by_state_counts_each_rule(spark, root):
    # UT holds one hospital under each disagreement rule, TX one large gap; the
    # NULL-state hospital has no rated survey row and stays aligned.
    assert rows(experience.mismatch_by_state(spark, root)) == [
        ("TX", 1, 0, 0, 1, 0, 1.0),
        ("UT", 2, 1, 1, 0, 0, 1.0),
        (None, 1, 0, 0, 0, 1, 0.0),
    ]


def test_aspect_variation_uses_each_aspects_latest_rated_period(spark, root):
    got = rows(experience.aspect_variation(spark, root))
    assert [(m, a, str(d), n, avg, sd) for m, a, d, n, avg, sd in got] == [
        ("H1", "Nurses", "2024-12-31", 3, 3.67, 1.528),
        ("H2", "Quiet", "2024-09-30", 2, 3.5, 0.707),
    ]


def test_aspect_star_distribution(spark, root):
    # Nurses at 2024-12-31: stars 2, 4 and 5 (D's suppressed rating is left out).
    # Quiet at 2024-09-30: stars 3 and 4; A's older 1 is another period.
    nurses, quiet = dt.date(2024, 12, 31), dt.date(2024, 9, 30)
    assert rows(experience.aspect_star_distribution(spark, root)) == [
        ("H1", "Nurses", nurses, 2, 1, 0.3333),
        ("H1", "Nurses", nurses, 4, 1, 0.3333),
        ("H1", "Nurses", nurses, 5, 1, 0.3333),
        ("H2", "Quiet", quiet, 3, 1, 0.5),
        ("H2", "Quiet", quiet, 4, 1, 0.5),
    ]


def test_aspect_correlations_skip_measures_absent_at_latest(spark):
    surveys = [
        survey("A", "H1", "Nurses - star rating", "2", "100", "2024-12-31"),
        survey("B", "H1", "Nurses - star rating", "4", "50", "2024-12-31"),
        survey("C", "H1", "Nurses - star rating", "5", "50", "2024-12-31"),
        survey("A", "H2", "Quiet - star rating", "1", "100", "2024-12-31"),
        survey("B", "H2", "Quiet - star rating", "3", "50", "2024-12-31"),
        survey("C", "H2", "Quiet - star rating", "3", "50", "2024-12-31"),
        survey("A", "H3", "Clean - star rating", "4", "100", "2023-12-31"),
        survey("B", "H3", "Clean - star rating", "5", "50", "2023-12-31"),
    ]
    folder = write_extracts({"facility_info": FACILITIES, "survey_results": surveys})
    # H3 is rated only in an older period, so no pair with it appears.
    # H1 (2, 4, 5) against H2 (1, 3, 3): covariance 1.6667, deviations 1.5275 and 1.1547.
    assert rows(experience.survey_aspect_correlations(spark, folder), "measure_a", "measure_b", "n_facilities") == [
        ("H1", "H2", 3)
    ]
    (corr,) = rows(experience.survey_aspect_correlations(spark, folder), "correlation")[0]
    assert abs(corr - 0.9449) < 1e-4


def test_rating_correlation(spark, root):
    assert rows(experience.rating_correlation(spark, root)) == [(3, -0.7857)]


# ---------------------------------------------------------------- ED index


def test_ed_hospital_index(spark, root):
    got = rows(
        timeliness.ed_hospital_index(spark, root),
        "facility_id", "ed_measures_included", "ed_performance_index", "avg_ed_minutes",
    )
    assert got == [("C", 3, 0.9167, 71.67), ("B", 1, 0.75, 200.0), ("A", 2, 0.5, 65.0), ("D", 1, 0.25, 300.0)]


def test_ed_state_index_is_unweighted(spark, root):
    assert rows(timeliness.ed_state_index(spark, root)) == [("TX", 1, 0.9167), ("UT", 2, 0.625), (None, 1, 0.25)]


def test_unified_view(spark, root):
    view = timeliness.ed_performance_unified(spark, root)
    assert view.count() == 6
    assert sorted(r[0] for r in view.select("facility_id").distinct().collect()) == ["A", "B", "C"]
    assert bag(view.select("state", "avg_state_ed_performance_index").distinct()) == [("TX", 0.9167), ("UT", 0.5833)]
    measures = bag(
        view.select("measure_id", "hospitals_reporting_measure", "measure_avg_score", "measure_stddev_score").distinct()
    )
    assert measures == [("M1", 5, 240.0, 114.02), ("M2", 2, 20.0, 14.14), ("M3", 1, 5.0, None)]
    percentiles = dict(((r[0], r[1]), r[2]) for r in rows(view, "facility_id", "measure_id", "perf_percentile"))
    assert percentiles == {
        ("A", "M1"): 1.0, ("B", "M1"): 0.75, ("C", "M1"): 0.75, ("A", "M2"): 0.0, ("C", "M2"): 1.0, ("C", "M3"): 1.0,
    }


def test_ed_extremes_and_national(spark, root):
    assert bag(timeliness.ed_state_extremes(spark, root)) == sorted(
        [("top", "TX", 0.9167), ("bottom", "UT", 0.5833)], key=repr
    )
    # Over every hospital of the index, the one without a state included:
    # (0.9167 + 0.75 + 0.5 + 0.25) / 4 and (71.67 + 200 + 65 + 300) / 4.
    assert rows(timeliness.ed_national_kpi(spark, root)) == [(4, 0.6042, 159.17)]


def test_ed_index_spread_by_state(spark, root):
    # UT holds A (0.5) and B (0.75): mean 0.625, sample deviation 0.125 * sqrt(2).
    assert rows(timeliness.ed_index_spread_by_state(spark, root)) == [
        ("UT", 2, 0.625, 0.1768, 0.5, 0.75),
        (None, 1, 0.25, None, 0.25, 0.25),
        ("TX", 1, 0.9167, None, 0.9167, 0.9167),
    ]


def test_ed_minutes_by_type(spark):
    catalog = [
        {"measure_id": m, "condition": "Emergency Department", "measure_name": f"Measure {m}", "unit": u,
         "lower_is_better": True}
        for m, u in (("M1", "minutes"), ("M2", "minutes"), ("M3", "percent"))
    ]
    extra = [
        care("A", "M1", "100"),  # exact duplicate: counted once
        care("B", "M1", "220", sample="12"),  # second score at the latest date: B's M1 is 210
        care("C", "M1", "999", end="2023-12-31"),  # older period: left out
    ]
    ed = [dict(r) for r in ED] + extra
    folder = write_extracts(
        {"facility_info": FACILITIES, "survey_results": SURVEYS, "care_measures": ed, "measure_catalog": catalog}
    )
    # Acute Care M1 holds A 100, B 210 and D 300; X is not in the dimension.
    assert rows(timeliness.ed_minutes_by_type(spark, folder)) == [
        ("Acute Care", "M1", "Measure M1", 3, 203.33, 100.17, 100.0, 300.0),
        ("Critical Access", "M1", "Measure M1", 1, 200.0, None, 200.0, 200.0),
        ("Acute Care", "M2", "Measure M2", 1, 30.0, None, 30.0, 30.0),
        ("Critical Access", "M2", "Measure M2", 1, 10.0, None, 10.0, 10.0),
    ]


def test_latest_detail_and_within_state(spark, root):
    assert timeliness.latest_measure_detail(spark, root).count() == 7
    ranks = dict(
        ((r[0], r[1]), r[2])
        for r in rows(timeliness.within_state_percentile(spark, root), "facility_id", "measure_id", "percentile_within_state")
    )
    assert len(ranks) == 7
    assert ranks.pop(("B", "M1")) == 1.0
    assert set(ranks.values()) == {0.0}


# ---------------------------------------------------------------- single changes


def index_of(spark, root):
    return dict(rows(timeliness.ed_hospital_index(spark, root), "facility_id", "ed_performance_index"))


def test_exact_repeat_changes_only_uncollapsed_reports(spark, root):
    changed = with_ed([care("A", "M1", "100")])
    assert index_of(spark, changed) == index_of(spark, root)
    assert dict(rows(timeliness.ed_state_index(spark, changed), "state", "avg_state_ed_performance_index"))["TX"] == 0.8667
    assert timeliness.within_state_percentile(spark, changed).count() == 8


def test_repeat_with_other_sample_survives_collapse(spark, root):
    changed = with_ed([care("C", "M3", "5", sample="11")])
    assert index_of(spark, changed)["C"] == 0.9375
    assert timeliness.latest_measure_detail(spark, changed).count() == 8
    base = bag(timeliness.state_measure_stats(spark, root, min_n=1))
    assert bag(timeliness.state_measure_stats(spark, changed, min_n=1)) == base


def test_newer_volume_row_moves_only_wider_scopes(spark, root):
    changed = with_ed([care("A", "EDV", "high", end="2025-03-31")])
    assert index_of(spark, changed) == index_of(spark, root)
    assert timeliness.ed_performance_unified(spark, changed).count() == 6
    assert timeliness.ed_state_index(spark, changed).count() == 0
    assert timeliness.latest_measure_detail(spark, changed).count() == 0
    assert timeliness.state_measure_stats(spark, changed, min_n=1).count() == 0
    assert timeliness.within_state_percentile(spark, changed).count() == 0
    assert timeliness.ownership_measure_stats(spark, changed, min_n=1).count() == 0


def test_newer_other_condition_row(spark, root):
    changed = with_ed([care("A", "M9", "7", end="2025-03-31", condition="Other Care")])
    assert index_of(spark, changed) == index_of(spark, root)
    assert bag(timeliness.ed_state_index(spark, changed)) == bag(timeliness.ed_state_index(spark, root))
    assert bag(timeliness.ownership_measure_stats(spark, changed, min_n=1)) == bag(
        timeliness.ownership_measure_stats(spark, root, min_n=1)
    )
    assert timeliness.latest_measure_detail(spark, changed).count() == 1
    assert timeliness.state_measure_stats(spark, changed, min_n=1).count() == 1
    assert timeliness.within_state_percentile(spark, changed).count() == 1


def test_newer_suppressed_row_empties_latest_reports(spark, root):
    changed = with_ed([care("B", "M2", "Not Available", end="2025-03-31")])
    assert timeliness.ed_hospital_index(spark, changed).count() == 0
    assert timeliness.ed_state_index(spark, changed).count() == 0
    assert timeliness.ed_performance_unified(spark, changed).count() == 0
    assert timeliness.latest_measure_detail(spark, changed).count() == 0
    assert timeliness.within_state_percentile(spark, changed).count() == 0


def test_line_breaks_only_hit_strict_reports(spark, root):
    def add_cr(r):
        r["end_date"] = r["end_date"] + "\r"
        return r

    changed = with_ed(transform=add_cr)
    assert index_of(spark, changed) == index_of(spark, root)
    assert bag(timeliness.ed_state_index(spark, changed)) == bag(timeliness.ed_state_index(spark, root))
    assert timeliness.ed_performance_unified(spark, changed).count() == 6
    assert timeliness.latest_measure_detail(spark, changed).count() == 0
    assert timeliness.within_state_percentile(spark, changed).count() == 0
    assert care_quality.latest_care_snapshot(spark, changed).count() == 8
