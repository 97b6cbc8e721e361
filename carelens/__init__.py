"""carelens: hospital-quality analytics on Spark.

Loads raw hospital extracts (general information, patient survey, timely and
effective care) into a validated star schema and computes peer comparisons:
rating summaries, survey variation, rating mismatches, latest-period
snapshots, peer percentiles and composite emergency-department indexes.

Every job is a lazy DataFrame built from Spark built-in operators, so Catalyst
and adaptive query execution choose the physical plan.
"""

__version__ = "0.1.0"
