"""Quantiles of care scores over any set of periods, without reading the scores again.

A quantile of a year can't be had from the quantiles of its quarters, but it can
from sketches of them. Each measure and period gets one KLL sketch of its scores,
a summary of bounded size that merges with others. The sketches are stored by
period; later rows of a period merge into its sketch, and a report over a
year, a decade or any other choice of periods merges the sketches it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.approximate import QUANTILES
from carelens.plans.warehouse import warehouse
from carelens.session import scratch_root
from carelens.sources.parted import merge_parts, read_parts
from carelens.sources.versioned import unused_version

# Values kept at the sketch's top level; the rank error is about 0.3 % of the rows.
SKETCH_SIZE = 2_000
SKETCH_SCHEMA = "measure_id string, end_date date, sketch binary"


def merged_sketches() -> Column:
    return F.kll_merge_agg_double("sketch", SKETCH_SIZE)


def add_scores(scores: DataFrame, path: str) -> list[str]:
    """Merge rows (measure_id, end_date, score_num) into the sketches below ``path``.

    Rows without a measure, period or score are left out. Every call counts its
    rows once more, so pass each release once. Returns the periods it touched.
    """
    spark = scores.sparkSession
    known = scores.dropna(subset=["measure_id", "end_date", "score_num"])
    new = known.groupBy("measure_id", "end_date").agg(F.kll_sketch_agg_double("score_num", SKETCH_SIZE).alias("sketch"))
    version = unused_version(spark, f"{path}/manifest")
    return merge_parts(
        new, F.date_format("end_date", "yyyy-MM-dd"), path, version,
        lambda rows: rows.groupBy("measure_id", "end_date").agg(merged_sketches().alias("sketch")),
    )


def quantiles_of(sketches: DataFrame, groups: Sequence[Column | str]) -> DataFrame:
    """Per group, the number of periods and scores, and the quantiles over all of them."""
    merged = sketches.groupBy(*groups).agg(F.count_distinct("end_date").alias("periods"), merged_sketches().alias("_all"))
    names = [c for c in merged.columns if c != "_all"]
    quantiles = F.kll_sketch_get_quantile_double("_all", F.array(*map(F.lit, QUANTILES)))
    return merged.select(*names, F.kll_sketch_get_n_double("_all").alias("rows"), quantiles.alias("_q")).select(
        *names, "rows", *[F.col("_q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def score_quantiles_by_year(spark: SparkSession, root, base: str | None = None) -> DataFrame:
    """Quartiles and 90th percentile of every measure's scores per year of the period's end.

    One row per measure_id and year, plus one with a null year for all years
    together. Scores are read once, into sketches by period in a new folder
    below ``base`` or the shared checkpoint folder.
    """
    path = f"{base or scratch_root(spark)}/score-sketches/{uuid.uuid4().hex}"
    add_scores(warehouse(spark, root).timely.select("measure_id", "end_date", "score_num"), path)
    sketches = read_parts(spark, path, SKETCH_SCHEMA).withColumn("year", F.year("end_date"))
    by_year = quantiles_of(sketches, ["measure_id", "year"])
    overall = quantiles_of(sketches, ["measure_id", F.lit(None).cast("int").alias("year")])
    return by_year.unionByName(overall)
