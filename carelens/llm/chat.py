"""Chat formatting with a grammar that can be parsed back.

A conversation becomes one string, a turn after the other::

    <turn>role
    text</turn>

``parse_turns`` is the only reader of that grammar. A turn is first written as
it is and parsed back; when the role or text that comes back differs from the
source, its markers are escaped, and when that is still not enough, its
backslashes too. So ordinary text stays untouched and every text survives.

Everything is built from DataFrame functions. Rendering and the round trip run
row by row before the shuffle, which then only joins the turns of one
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.shared import read_table

OPEN, CLOSE = "<turn>", "</turn>"
# Escapes of the markers and of the line break that ends a role.
MARKERS = ((OPEN, "\\o"), (CLOSE, "\\c"))
LINE_BREAK = ("\n", "\\l")
BACKSLASH = ("\\", "\\b")


def _escaped(text: Column, pairs) -> Column:
    for plain, code in pairs:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo every escape; the backslash comes last, as no other code may arise from it."""
    for plain, code in (*MARKERS, LINE_BREAK, BACKSLASH):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def parse_turns(formatted: Column) -> Column:
    """Read formatted text back: an array of (role, text) in order."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda piece: F.contains(piece, F.lit(OPEN)))

    def turn(piece: Column) -> Column:
        inner = F.substring_index(piece, OPEN, -1)
        role = F.substring_index(inner, "\n", 1)
        text = F.substr(inner, F.length(role) + 2)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE))


def format_conversations(conversations: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, turns.

    Turns follow each other by ``turn`` (null first), equal ones by their
    content. A null role or text counts as empty. ``loss_spans`` lists the
    (start, length) of the stretches of ``formatted`` that a model is trained
    on: the texts of ``trained_roles``, without markers. ``turns`` is
    ``formatted`` parsed back. Repeated rows are turns of their own; rows with
    a null conv_id form one conversation; no rows give no rows.
    """
    role, text = F.col("role"), F.col("text")
    source = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Each attempt is kept only where parsing gives back exactly the turn.
    plain = (role, text)
    marked = (_escaped(role, (*MARKERS, LINE_BREAK)), _escaped(text, MARKERS))
    full = (_escaped(role, (BACKSLASH, *MARKERS, LINE_BREAK)), _escaped(text, (BACKSLASH, *MARKERS)))
    wanted = F.array(F.struct(role.alias("role"), text.alias("text")))
    attempt = F.lit(2)
    for level, written in ((1, marked), (0, plain)):
        attempt = F.when(parse_turns(_render(*written)) == wanted, F.lit(level)).otherwise(attempt)
    rendered = source.withColumn("_level", attempt).select(
        "conv_id",
        "turn",
        role.isin(*trained_roles).alias("trained"),
        *(
            F.when(F.col("_level") == 0, plain[i]).when(F.col("_level") == 1, marked[i]).otherwise(full[i]).alias(name)
            for i, name in enumerate(("head", "body"))
        ),
    )
    piece = rendered.select("conv_id", "turn", "trained", _render(F.col("head"), F.col("body")).alias("piece"), F.length("body").alias("body_chars"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "piece").rowsBetween(Window.unboundedPreceding, 0)
    placed = piece.withColumn("end", F.sum(F.length("piece").cast("long")).over(so_far))
    span = F.struct((F.col("end") - len(CLOSE) - F.col("body_chars")).alias("start"), F.col("body_chars").alias("length"))
    joined = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("end", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), span))).alias("loss_spans"),
    )
    formatted = joined.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")
    return formatted.withColumn("turns", parse_turns(F.col("formatted")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of formatted conversations, all read from the formatted text."""
    turn_lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    return formatted.withColumn("_loss", F.array_join(masked, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_digests(spark: SparkSession, root: str) -> DataFrame:
    """Format every conversation and report its turns, loss text and length."""
    return conversation_digests(format_conversations(read_table(spark, root, "conversations")))
