"""How certain the ranking of states is."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rnd
from carelens.plans.scorecards import hospital_outcomes
from carelens.plans.warehouse import warehouse

# Redraws of each state's hospitals. With so many, the share of redraws beyond a
# bound meant for 2.5 % is off by more than 1.5 % less often than once in 10,000.
REDRAWS = 2_000
# Share of redraws left out at either end.
TAIL = 0.025
# Most numbers drawn at once; 32 MB.
DRAWN_AT_ONCE = 1 << 22


def redrawn_means(name: str, values: np.ndarray, counts: np.ndarray, redraws: int) -> np.ndarray:
    """Means of as many values as there are, drawn with replacement, once for every redraw.

    ``values`` occur ``counts`` times. The draw follows from ``name`` and the
    values alone.
    """
    random = np.random.default_rng(zlib.crc32(name.encode()))
    n, means = int(counts.sum()), []
    for first in range(0, redraws, step := max(1, DRAWN_AT_ONCE // len(values))):
        drawn = random.multinomial(n, counts / n, size=min(step, redraws - first))
        means.append(drawn @ values / n)
    return np.concatenate(means)


def rank_intervals(outcomes: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """outcome, state, hospitals, mean_value, state_rank, rank_low, rank_high from (outcome, state, value).

    Hospitals are first counted per state and value. Values are ratings or
    indexes of a few decimals, so a state's counts stay small however many
    hospitals it has, and a redraw is one multinomial draw from them. Every
    redraw ranks all states anew.
    """
    counted = outcomes.groupBy("outcome", "state", "value").count()
    states = counted.groupBy("outcome", "state").agg(
        F.sum("count").alias("hospitals"), rnd(F.sum(F.col("value") * F.col("count")) / F.sum("count"), 4).alias("mean_value"),
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("values"),
    )

    def redrawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("values")
            starts, values, counts = column.offsets.to_numpy(), column.values.field("value").to_numpy(), column.values.field("count").to_numpy()
            for i, (outcome, state) in enumerate(zip(batch.column("outcome").to_pylist(), batch.column("state").to_pylist(), strict=True)):
                here = slice(starts[i], starts[i + 1])
                means = redrawn_means(f"{outcome}|{state}", values[here], counts[here], redraws)
                yield pa.RecordBatch.from_pydict(
                    {"outcome": [outcome] * redraws, "state": [state] * redraws, "redraw": pa.array(np.arange(redraws), pa.int32()), "mean": means}
                )

    redraw = states.select("outcome", "state", "values").mapInArrow(redrawn, "outcome string, state string, redraw int, mean double")
    ranked = redraw.withColumn("mean", rnd("mean", 4)).withColumn("rank", F.rank().over(Window.partitionBy("outcome", "redraw").orderBy(F.desc("mean"))))
    ranks = ranked.groupBy(F.col("outcome").alias("_outcome"), F.col("state").alias("_state")).agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    outside = int(TAIL * redraws)
    return states.join(ranks, (F.col("outcome") == F.col("_outcome")) & (F.col("state") == F.col("_state"))).select(
        "outcome", "state", "hospitals", "mean_value",
        F.rank().over(Window.partitionBy("outcome").orderBy(F.desc("mean_value"))).cast("bigint").alias("state_rank"),
        F.element_at("ranks", outside + 1).cast("bigint").alias("rank_low"), F.element_at("ranks", -outside - 1).cast("bigint").alias("rank_high"),
    )


def state_rank_certainty(spark: SparkSession, root) -> DataFrame:
    """Each state's rank by rating, patient rating and ED index, and between which ranks chance may move it.

    A state with few hospitals may be best or worst by chance. If its hospitals
    were drawn anew from those it has, its rank would fall outside ``rank_low``
    to ``rank_high`` one time in twenty.
    """
    return rank_intervals(hospital_outcomes(spark, warehouse(spark, root)).where("state IS NOT NULL").select("outcome", "state", "value"))
