"""Chat formatting: turns of typed content parts become one training text with placeholders and a loss mask.

A turn is written as `<|turn|>role<|text|>content<|end|>`. Image, audio and document parts become the
placeholders `<|image|>`, `<|audio|>` and `<|document|>`; `<|next|>` separates the parts of one turn.
Every `<|` inside a role or a text gets a backslash between its two characters (and one more where there
are backslashes already), so no text can forge a marker and unescape() gives back each text exactly.

Null roles and texts count as empty, unknown kinds of parts as text. Turns are ordered by turn number
(nulls first), ties by role and content; repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END, NEXT = "<|turn|>", "<|text|>", "<|end|>", "<|next|>"
#: Tokens that a placeholder stands for, for each unit of the attachment: image patches, audio seconds, document pages.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}
PART_TYPE = "struct<kind:string,text:string,reference:string,units:bigint>"


def escape(text: Column) -> Column:
    """A text in which no marker can start."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of escape()."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def text_part(text: Column) -> Column:
    """A content part that holds text only."""
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                    F.lit(None).cast("bigint").alias("units")).cast(PART_TYPE)


def format_chats(messages: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts") -> DataFrame:
    """One row for each chat: (chat, segments, attachments, n_attachment_tokens).

    `parts` is an array of PART_TYPE. segments is the text in order, cut where the loss mask changes:
    (text, loss), with loss true for what an assistant says. attachments has (kind, reference, tokens) in
    the order of the placeholders.
    """
    rows = messages.select(
        F.col(chat).alias("chat"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.filter(F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>")), lambda part: part.isNotNull()).alias("parts"))
    turns = rows.select("chat", F.struct(
        "turn", "role", F.array_join(F.transform("parts", _placeholder_or_text), NEXT).alias("content"),
        F.transform(F.filter("parts", lambda part: part["kind"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attachments"),
    ).alias("turn"))
    chats = turns.groupBy("chat").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        _segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        _segment(t["content"], t["role"] == "assistant"), _segment(F.lit(END), F.lit(False)))))
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return chats.select(F.col("chat").alias(chat), segments.alias("segments"), attachments.alias("attachments")).withColumn(
        "n_attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]))


def _placeholder_or_text(part: Column) -> Column:
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    rate = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"),
                    (F.coalesce(part["units"], F.lit(0)) * rate[part["kind"]]).cast("bigint").alias("tokens"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def chat_text(segments: str = "segments") -> Column:
    """The whole text of a formatted chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """The unescaped text under the loss mask, without separators."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a chat's whole text holds; placeholders stay in the text."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^<\|turn\|>.*?<\|text\|>", "")).alias("text")))
