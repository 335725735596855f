"""Conversations as training text with turn markers, a loss mask and attachments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Tokens that each kind of attachment takes up per unit (image tile, second of
# sound, page) once it is expanded for the model.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PARTS = "array<struct<type: string, text: string, uri: string, units: int>>"


def escape(text: Column) -> Column:
    """``text`` with a backslash before each bar and backslash.

    Control strings start with ``<|``. As no bar stands alone, texts that are
    joined cannot form one either.
    """
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def visit(part: Column) -> Column:
    """The text of one content part: its escaped text, or its kind's placeholder."""
    out = F.when(part["type"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["type"], F.lit("|>")))
    return out.otherwise(F.coalesce(escape(part["text"]), F.lit("")))


def attachment(part: Column) -> Column:
    """Reference of a part that is not text, with the tokens it expands to."""
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    tokens = per_unit[part["type"]] * F.coalesce(part["units"], F.lit(1))
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def text_parts(turns: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role, text as rows with typed parts, one text part each."""
    part = F.struct(F.lit("text").alias("type"), "text", F.lit(None).alias("uri"), F.lit(None).alias("units"))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has conv_id, turn, role and parts (see ``PARTS``). Returns
    conv_id, n_turns, formatted, loss_spans (start from 1 and length in
    characters of each assistant text), attachments (type, uri and tokens, in
    the order of their placeholders) and attachment_tokens.

    Turns are ordered by turn, null first; ties by role, then parts, so
    reruns agree. Repeated rows are turns of their own. A null role, part or
    text is empty; a part of unknown type counts as text. A null conv_id is a
    conversation of its own. Other columns are ignored; an empty table gives
    an empty result. A conversation becomes one row, however long it is.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(BODY))
    body = F.array_join(F.transform(parts, visit), "")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    shown = turns.select("conv_id", "turn", "role", "parts", head.alias("head"), body.alias("body"))
    before = F.sum(F.length("head") + F.length("body") + len(END)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = shown.select(
        "conv_id",
        F.struct(
            F.row_number().over(order).alias("no"),
            F.concat("head", "body", F.lit(END)).alias("shown"),
            F.when(
                F.col("role") == "assistant",
                F.struct((F.coalesce(before, F.lit(0)) + F.length("head") + 1).alias("start"), F.length("body").alias("length")),
            ).alias("loss"),
            F.transform(F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT)), attachment).alias("attached"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.shown", "").alias("formatted"),
        F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0), lambda n, x: n + x))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda x: x != "")
    role = lambda x: F.substring_index(x, BODY, 1)
    return F.transform(
        pieces,
        lambda x: F.struct(
            unescape(F.substr(role(x), F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(x, F.length(role(x)) + len(BODY) + 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int"), s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations and read turns and loss text back from the result.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line feed), loss_chars, loss_sha256 and formatted_chars.
    """
    done = format_conversations(text_parts(conversations))
    told = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select(
        "conv_id", told.alias("told"), read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted"
    )
    return read.select(
        "conv_id",
        F.size("told").cast("long").alias("n_turns"),
        F.sha2(F.array_join("told", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
