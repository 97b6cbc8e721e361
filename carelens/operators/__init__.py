"""Reusable, domain-neutral DataFrame -> DataFrame operators."""

from carelens.operators.dedup import collapse_duplicates, consistent_rows
from carelens.operators.ranking import peer_percentile, top_k_per_group
from carelens.operators.snapshot import latest_per_group, latest_snapshot
from carelens.operators.stats import composite_index, group_stats, pearson

__all__ = [
    "collapse_duplicates",
    "composite_index",
    "consistent_rows",
    "group_stats",
    "latest_per_group",
    "latest_snapshot",
    "peer_percentile",
    "pearson",
    "top_k_per_group",
]
