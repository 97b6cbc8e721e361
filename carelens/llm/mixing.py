"""Mixing sources to target weights, in blocks of fixed length.

The words of each source form one line, document after document in hashed
order, cut into blocks of equal length. The mix is dealt into output shards of
equal size. Each shard draws how many of its slots each source gets: a
pseudorandom permutation spreads the sources' shares over all slots, so a
shard's counts are a multinomial draw under the condition that the mix as a
whole meets its targets. The slots that a source got, shard after shard, go
through that source's own permutation to the indexes of its blocks, and blocks
join the slots by index. A source that gives more than it has is passed through
again in another order, so no block is used three times before all are used
twice.

Only word counts and block numbers are shuffled, never one source in one task.
The mix follows from ids and texts alone, however the documents are split into
files or partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.shared import WORD, read_table, running_totals, staged

WEIGHTS = (5, 2, 1)


def permuted(index: Column, size: Column, key: Column, rounds: int = 12) -> Column:
    """A pseudorandom one-to-one map of 0..size-1 onto itself: a swap-or-not shuffle.

    Each round pairs every index with a partner and a hash of the pair decides
    whether the two swap places (Hoang, Morris and Rogaway, 2012).
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Targets per source from (source, source_size): adds source_no and target.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``repeats`` times its source's
    size and the others share the excess by weight. This ends at one common
    level, each target being the smaller of its limit and weight times level.
    The table has one row per source, so its windows stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Suppose the sources that fill up first are full: the rest then shares what is
    # left. The true level is the highest that any such supposition gives.
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    full_before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
        .withColumn("_limit", F.col("source_size") * repeats)
        .withColumn("_level", (F.sum("source_size").over(everything) * share - full_before) / weight_left)
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.max("_level").over(everything) * F.col("_weight")))
        .select("source", "source_no", "source_size", "target")
    )


class Mix:
    """A mix of ``documents``, which may hold any columns beside doc_id, text and source.

    ``sized`` has a row per document with its words, source and target;
    ``slots`` a row per slot of the mix with the block it takes; ``spans`` the
    stretches of documents that make up each block.
    """

    def __init__(self, documents: DataFrame, block_words: int = 128, shard_slots: int = 8192, seed: int = 17):
        counted = documents.select(
            "_row", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("text").alias("_content")
        )
        counted = staged(counted, "word-counts")
        sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = source_targets(sizes).withColumnRenamed("source", "_source")
        self.sized = staged(counted.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "sized")
        self.slots = self._slots(targets.where("source_size > 0"), block_words, shard_slots, seed)
        self.spans = self._spans(block_words)

    def _slots(self, targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
        before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
        shares = (
            targets.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
            .withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
            .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
            .where("slots > 0")
        )
        # Numbers are made in runs, so that a large source is not unrolled by one
        # task; a stated partition count keeps Spark from merging these few rows.
        run, partitions = 1 << 15, int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs = shares.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {run})")))
        runs = runs.repartition(partitions, "source_no", "run")
        numbers = runs.withColumn("number", F.explode(F.expr(f"sequence(run * {run}, least(slots, (run + 1) * {run}) - 1)")))
        place = permuted(F.col("first") + F.col("number"), F.col("all_slots"), F.lit(seed))
        draws = numbers.select("source_no", "blocks", F.floor(place / shard_slots).alias("shard")).groupBy("source_no", "blocks", "shard").agg(F.count("*").alias("drawn"))
        counted = running_totals(staged(draws, "shard-draws"), "source_no", ["shard"], "drawn", "begun")
        # A shard has at most one row per source.
        shard = Window.partitionBy("shard")
        others = shard.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
        laid = counted.withColumn("ahead", F.coalesce(F.sum("drawn").over(others), F.lit(0))).withColumn("in_shard", F.sum("drawn").over(shard))
        slots = laid.repartition(partitions, "source_no", "shard").withColumn("number", F.explode(F.sequence("begun", F.col("begun") + F.col("drawn") - 1)))
        return slots.withColumn("pass", F.expr("number div blocks")).select(
            "source_no",
            "pass",
            permuted(F.col("number") % F.col("blocks"), F.col("blocks"), F.hash(F.lit(seed), "source_no", "pass")).alias("block"),
            "shard",
            permuted(F.col("ahead") + F.col("number") - F.col("begun"), F.col("in_shard"), F.hash(F.lit(seed), "shard")).alias("slot"),
        )

    def _spans(self, block_words: int) -> DataFrame:
        laid = running_totals(self.sized.where("size > 0"), "source_no", ["doc_id", "_content"], "size", "begin", ties=("_row",))
        cut = laid.withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")))
        start = F.greatest(F.col("begin"), F.col("block") * block_words)
        end = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * block_words)
        return cut.select("source_no", "block", "_row", start.alias("at"), (start - F.col("begin")).alias("start"), (end - start).alias("length"))

    def taken(self) -> DataFrame:
        """Words taken from each document, repeats counted: _row, taken."""
        uses = self.slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
        # Spark can't foresee how many slots a few sources unroll to, so it is told not to broadcast them.
        return self.spans.join(uses.hint("merge"), ["source_no", "block"]).groupBy("_row").agg(F.sum(F.col("uses") * F.col("length")).alias("taken"))


def mix_report(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    Sizes are words, none for a null text. Rows that repeat a doc_id are
    documents of their own; null sources form one source; documents without
    words get a row and nothing is taken from them.
    """
    mix = Mix(documents.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("_row")))
    taken = mix.taken().withColumnRenamed("_row", "_taken_row")
    return mix.sized.join(taken, F.col("_row") == F.col("_taken_row"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def _numbered(documents: DataFrame) -> DataFrame:
    """Every document whole in one column, so that no name of its columns is in the way, and a number."""
    return staged(documents.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")), "documents")


def _stretches(text: str, parts: str) -> Column:
    """``parts`` (start, length and more) with the ``words`` of each stretch of ``text``, white space before them included."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))

    def cut(words: Column) -> Column:
        return F.transform(parts, lambda p: p.withField("words", F.array_join(F.slice(words, (p["start"] + 1).cast("int"), p["length"].cast("int")), "")))

    # Held in an array of one, the text is split once and not for every stretch.
    return F.element_at(F.transform(F.array(pieces), cut), 1)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    A document has one row for each pass that takes some of it, holding the
    words taken in their order. Where a pass takes all its words, the text is
    unchanged. Documents without words, whose text is null or white space, are
    in no mix. ``n_chars``, if there, is the length of the new text.
    """
    kept = _numbered(documents)
    mix = Mix(kept.select("_row", "_doc.doc_id", "_doc.text", "_doc.source"))
    parts = (
        mix.spans.join(mix.slots.hint("merge"), ["source_no", "block"])
        .groupBy("_row", "pass")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("_parts"), F.sum("length").alias("_words"))
        .join(mix.sized.select("_row", F.col("size").alias("_size")), "_row")
        .select(F.col("_row").alias("_part_row"), "_parts", (F.col("_words") == F.col("_size")).alias("_whole"))
    )
    mixed = kept.join(parts, F.col("_row") == F.col("_part_row"))
    mixed = mixed.withColumn("_text", F.when(F.col("_whole"), F.col("_doc.text")).otherwise(F.array_join(_stretches("_doc.text", "_parts")["words"], "")))
    changed = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("_text").cast(documents.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(name, F.col("_doc").getField(name)).alias(name) for name in documents.columns])


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix as training shards: shard, slot, source and text, one row per slot.

    A text is a block of words of one source, which may join the end of one
    document and the start of the next. The last block of a source may be short.
    """
    kept = _numbered(documents)
    mix = Mix(kept.select("_row", "_doc.doc_id", "_doc.text", "_doc.source"))
    parts = mix.spans.groupBy("_row").agg(F.collect_list(F.struct("source_no", "block", "at", "start", "length")).alias("_parts")).withColumnRenamed("_row", "_part_row")
    cut = kept.join(parts, F.col("_row") == F.col("_part_row")).select("_doc.source", F.explode(_stretches("_doc.text", "_parts")).alias("p"))
    blocks = cut.select("source", "p.source_no", "p.block", F.struct("p.at", "p.words").alias("part")).groupBy("source", "source_no", "block").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda part: part["words"]), "\n").alias("text")
    )
    return mix.slots.join(blocks, ["source_no", "block"]).select("shard", "slot", "source", "text")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents by source and report what is taken from each."""
    return mix_report(read_table(spark, root, "documents"))
