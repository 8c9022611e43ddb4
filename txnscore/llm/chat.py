"""Conversations as training text: one marked, reversible string per conversation, built by Spark expressions.

Template. Neighbouring turns of one role form a run ``<|turn|>role<|text|>first<|next|>second<|end|>``. Markers,
and the control strings of other chat formats (``<s>``, ``</s>``, ``[INST]``, ``[/INST]``), never stand in the
written texts: each gets a backslash after its first character, which ``read_chats`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNT_ROLE = "assistant"
_CONTROL_TAIL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings; a run of backslashes inside one grows by one."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_TAIL, "$1$2$3")


def collect_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns ``(turn, role, text)`` in order, null numbers first.

    Null roles and texts are empty. Equal turn numbers are ordered by role, then text; repeated rows all stay.
    Rows without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.where("conv_id is not null").select("conv_id", turn.alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns")))


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` as one row each: ``conv_id``, ``text`` and ``segments``.

    ``segments`` cuts ``text`` into ``(text, loss)`` parts for a trainer to tokenise one by one; ``loss`` marks
    what the model is to learn, the assistant's texts without any marker. Nulls, ties and repeated rows are
    read as in ``collect_turns``; an empty table gives no rows.
    """
    turns = F.col("turns")
    ordered = collect_turns(conversations).select("conv_id", "turns", F.filter(
        F.transform(turns, lambda t, i: F.when((i == 0) | (t.role != F.get(turns, i - 1).role), i)),
        lambda i: i.isNotNull()).alias("starts"))

    def run(start, k):
        length = F.coalesce(F.get("starts", k + 1), F.size(turns)) - start
        return F.struct(F.get(turns, start).role.alias("role"), F.slice(turns, start + 1, length).text.alias("texts"))

    def part(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(run):
        texts = F.transform(run.texts, lambda text, i: F.array(
            part(F.when(i == 0, F.concat(F.lit(TURN), escape(run.role), F.lit(TEXT))).otherwise(NEXT), F.lit(False)),
            part(escape(text), run.role == LEARNT_ROLE)))
        return F.concat(F.flatten(texts), F.array(part(F.lit(END), F.lit(False))))

    merged = ordered.select("conv_id", F.transform("starts", run).alias("runs"))
    written = merged.select("conv_id", F.flatten(F.transform("runs", parts)).alias("segments"))
    return written.select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def read_chats(formatted: DataFrame) -> DataFrame:
    """The rows of ``format_chats`` with ``turns(role, text)`` read back from ``text`` and ``learnt``, the plain
    text under the loss mask."""
    def turns(run):
        fields = F.split(run, r"<\|(?:text|next|end)\|>")
        return F.transform(F.slice(fields, 2, F.size(fields) - 2), lambda text: F.struct(
            unescape(F.get(fields, 0)).alias("role"), unescape(text).alias("text")))

    runs = F.split("text", r"<\|turn\|>")
    learnt = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    return formatted.select("*", F.flatten(F.transform(F.slice(runs, 2, F.size(runs)), turns)).alias("turns"),
                            F.array_join(learnt, "").alias("learnt"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, read back from its text, to compare with the source.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_*`` the text under the loss mask.
    """
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read_chats(format_chats(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
