"""The six reporting views that dashboards read, registered as temporary views.

Views are lazy: each is the DataFrame of its report over the given
warehouse, so a view over published tables reads those tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from carelens.plans import experience, ratings, timeliness

VIEW_NAMES = (
    "vw_avg_rating_by_state",
    "vw_avg_rating_by_type_ownership",
    "vw_patient_vs_overall_rating",
    "vw_hcahps_aspect_variation",
    "vw_patient_rating_mismatch",
    "vw_ed_performance_unified",
)


def view_frames(spark: SparkSession, wh) -> dict:
    return {
        "vw_avg_rating_by_state": ratings.rating_summary(wh.rated, ["state"]),
        "vw_avg_rating_by_type_ownership": ratings.rating_by_type_ownership_all(spark, wh),
        "vw_patient_vs_overall_rating": experience.patient_vs_overall_detail(spark, wh),
        "vw_hcahps_aspect_variation": experience.aspect_variation(spark, wh),
        "vw_patient_rating_mismatch": experience.patient_rating_mismatch_detail(spark, wh),
        "vw_ed_performance_unified": timeliness.ed_performance_unified(spark, wh),
    }


def register_views(spark: SparkSession, wh) -> list[str]:
    """Create or replace every reporting view; returns their names."""
    for name, df in view_frames(spark, wh).items():
        df.createOrReplaceTempView(name)
    return list(VIEW_NAMES)
