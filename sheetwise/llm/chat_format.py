"""Chat transcripts as one marked-up string each, from which every turn can be read back.

A turn reads ``[INST]role[/INST] text </s>``.  Texts may hold the marks themselves.  A text
that would not come back as it was gets a backslash before every mark in it; the parser takes
a mark after a backslash for text and drops one backslash.  The template puts a space before
each of its own closing marks, so a text that ends in a backslash does no harm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The template's marks; none holds white space or a backslash.
MARKS = r"\[/?INST\]|</s>"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({MARKS})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({MARKS})", "$1")


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("[INST]"), t["role"], F.lit(" [/INST] "), t["text"], F.lit(" </s>"))), "")


def _pieces(formatted: Column) -> Column:
    """The turns as written: role and text, marks inside them still escaped."""
    turns = F.filter(F.split(formatted, r"(?<= )</s>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.substring_index(t, " [/INST] ", 1).substr(F.lit(7), F.length(t)).alias("role"),
        t.substr(F.instr(t, " [/INST] ") + 9, F.length(t) - F.instr(t, " [/INST] ") - 9).alias("text")))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of role and text."""
    return F.transform(_pieces(formatted), lambda t: F.struct(
        unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where the texts to train on stand in the formatted string: ``start`` (from 0) and
    ``length`` in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<role:string,start:int,length:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        text_at = state["at"] + F.length(turn["role"]) + 15
        span = F.struct(turn["role"].alias("role"), text_at.alias("start"), F.length(turn["text"]).alias("length"))
        return F.struct((text_at + F.length(turn["text"]) + 5).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(_pieces(formatted), start, step)["spans"]
    return F.transform(F.filter(spans, lambda s: s["role"] == role), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))


def masked_text(formatted: Column) -> Column:
    """All text to train on, cut out of the formatted string by its spans, as it was before
    escaping."""
    return F.array_join(F.transform(loss_spans(formatted), lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """``(conv_id, formatted, escaped, round_trips)`` of ``rows(conv_id, turn, role, text)``.

    Turns stand in order of ``turn``; equal or null turn numbers in order of role and text,
    nulls first.  Null roles and texts count as empty, and repeated rows are repeated turns.
    Each conversation is first written as it is and parsed again; only if the turns differ
    from the source is its content escaped.  ``round_trips`` says that what stands in
    ``formatted`` gives back the source.  A conversation is one string, so one task holds it;
    conversations are spread over all tasks."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    plain = turns.withColumn("plain", render(F.col("turns")))
    chosen = plain.withColumn("escaped", parse(F.col("plain")) != F.col("turns")).withColumn(
        "formatted", F.when(F.col("escaped"), render(safe)).otherwise(F.col("plain")))
    return chosen.select("conv_id", "formatted", "escaped", (parse(F.col("formatted")) == F.col("turns")).alias("round_trips"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: number and digest of the
    turns, and length and digest of the text under the loss mask."""
    turns = parse(F.col("formatted"))
    done = format_conversations(rows).select(
        "conv_id", "formatted", "escaped", "round_trips", turns.alias("turns"),
        masked_text(F.col("formatted")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped", "round_trips")
