"""Facilities that return under a new id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import clean_text
from carelens.plans.history import changed_facilities
from carelens.plans.warehouse import warehouse

PIECE = 3
LEAST_LIKENESS = 0.6


def name_pieces(*parts: str) -> Column:
    """The distinct three-character sequences of the letters and digits in ``parts``, in lower case."""
    text = F.regexp_replace(F.lower(F.concat(*[F.coalesce(p, F.lit("")) for p in parts])), r"[^\p{L}\p{Nd}]", "")

    def cut(whole: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(whole) - (PIECE - 1), F.lit(1)))
        return F.array_distinct(F.filter(F.transform(places, lambda i: F.substring(whole, i, PIECE)), lambda piece: F.char_length(piece) == PIECE))

    # As an element the text is made once, not again for each of its pieces.
    return F.transform(F.array(text), cut)[0]


def alike_facilities(new: DataFrame, old: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """new_facility_id, old_facility_id and likeness of all pairs in one state with at least ``least`` likeness.

    Likeness is the share of name pieces that both facilities have. Two sets
    that share so much have one of their rarest pieces in common: with the
    pieces of each in order of rarity, leaving out as many as the shared part
    needs at least, but one, can't part them. Only facilities with such a piece
    in common meet, and only if enough pieces follow it on both sides.

    Sides are sort-merge joined: Spark takes the pieces for far smaller than
    they are and would send those of all facilities to every executor.
    """
    sides = []
    for rows, side in ((new, "new"), (old, "old")):
        pieces = name_pieces("facility_name", "city_town")
        sides.append(rows.where("state IS NOT NULL").select(F.lit(side).alias("side"), "facility_id", F.lower("state").alias("state"), pieces.alias("pieces")))
    each = sides[0].unionByName(sides[1])
    spread = each.select("side", "facility_id", "state", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    common = spread.groupBy("state", "piece").agg(F.count("*").alias("uses"))
    rarity = Window.partitionBy("side", "facility_id").orderBy("uses", "piece")
    rarest = spread.join(common.hint("merge"), ["state", "piece"]).withColumn("place", F.row_number().over(rarity)).where(
        F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    )

    def met(side: str) -> DataFrame:
        after = F.col("n") - F.col("place")
        return rarest.where(F.col("side") == side).select(
            "state", "piece", F.col("facility_id").alias(f"{side}_facility_id"), F.col("n").alias(f"_n_{side}"), after.alias(f"_after_{side}")
        )

    # At the first piece in common, it and those after it are all that two sets can share.
    needed = (F.col("_n_new") + F.col("_n_old")) * (least / (1 + least)) - 1e-9
    pairs = met("new").join(met("old").hint("merge"), ["state", "piece"]).where(1 + F.least("_after_new", "_after_old") >= needed)
    pairs = pairs.select("new_facility_id", "old_facility_id").distinct()
    for rows, side in zip(sides, ("new", "old"), strict=True):
        held = rows.select(F.col("facility_id").alias(f"{side}_facility_id"), F.col("pieces").alias(f"_{side}"))
        pairs = pairs.join(held.hint("merge"), f"{side}_facility_id")
    shared = F.size(F.array_intersect("_new", "_old"))
    likeness = shared / (F.size("_new") + F.size("_old") - shared)
    return pairs.select("new_facility_id", "old_facility_id", likeness.alias("likeness")).where(F.col("likeness") >= least)


def match_best_first(pairs: DataFrame) -> DataFrame:
    """Take pairs by likeness, then by smaller ids, leaving out facilities already taken.

    Every round takes all pairs that are the best of both their facilities, as
    going through the sorted pairs one by one would, and drops what they rule
    out. The pairs left are written to the shared checkpoint folder in between.
    """
    order = F.struct((-F.col("likeness")).alias("_minus"), F.col("new_facility_id").alias("_new"), F.col("old_facility_id").alias("_old"))
    left, taken = pairs.checkpoint(), []
    while not left.isEmpty():
        ranked = left
        for side in ("new", "old"):
            ranked = ranked.withColumn(f"_best_{side}", F.min(order).over(Window.partitionBy(f"{side}_facility_id")))
        best = ranked.where((F.col("_best_new") == order) & (F.col("_best_old") == order)).select(*pairs.columns).checkpoint()
        taken.append(best)
        for side in ("new", "old"):
            left = left.join(best.select(f"{side}_facility_id"), f"{side}_facility_id", "left_anti")
        left = left.select(*pairs.columns).checkpoint()
    matched = taken[0] if taken else left
    for best in taken[1:]:
        matched = matched.unionByName(best)
    return matched


def renumbered_facilities(spark: SparkSession, root) -> DataFrame:
    """New facilities that look like one known before, each paired with the likeliest.

    A facility that reopens under another id would count twice. New ones come
    from the facility changes; name and city are compared with the facilities of
    the same state, whatever their case, spaces and punctuation.
    ``old_still_listed`` tells a move from one id to the other from two hospitals
    that are both open.
    """
    wh = warehouse(spark, root)
    current = changed_facilities(wh)
    listed = wh.raw("facility_info").select(clean_text("facility_id").alias("facility_id"))
    matched = match_best_first(alike_facilities(current.join(listed.hint("merge"), "facility_id", "left_anti"), wh.dim))
    still = current.select(F.col("facility_id").alias("old_facility_id"), F.lit(True).alias("_listed"))
    return matched.join(still.hint("merge"), "old_facility_id", "left").select(
        "new_facility_id", "old_facility_id", "likeness", F.coalesce("_listed", F.lit(False)).alias("old_still_listed")
    )
