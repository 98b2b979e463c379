"""Format conversations as one training text each, so that a parser gets the same turns back.

The grammar of a text is a sequence of turns, each

    [INST] role [/INST] text </s>

without the spaces. A role or text may hold such control strings itself. Then they are escaped
by a backslash behind the first character, one more than stood there before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"
CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render(turns: Column) -> Column:
    """The text of an array of (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("[INST]"), t["role"], F.lit("[/INST]"), t["text"], F.lit("</s>"))), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Where the texts of ``role`` stand, escapes included: an array of (start from 1, length)."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in (1, 2))
    lengths = F.zip_with(roles, texts, lambda r, t: F.struct(
        (unescape(r) == role).alias("own"), F.length(r).alias("role"), F.length(t).alias("text")))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    ends = len("[INST]") + len("[/INST]")

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + turn["role"] + ends
        span = F.struct(begin.alias("start"), turn["text"].alias("length"))
        return F.struct((begin + turn["text"] + len("</s>")).alias("at"), F.when(
            turn["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(lengths, start, step, lambda state: state["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row (conv_id, formatted, loss_spans) for each conversation of ``rows`` (conv_id, turn, role, text).

    A conversation is first rendered as it is. If the parser doesn't return its very turns, its
    contents are escaped, and the result is compared again; a text that still differs fails the
    job. Turns stand in order of turn, role and text, null turns first; repeated rows are kept.
    A null role or text is empty. A conversation becomes one value, so it must fit into a row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array("turns"), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    plain = render(F.col("turns"))
    found = rows.groupBy("conv_id").agg(F.collect_list(said).alias("turns")).withColumn("turns", turns)
    found = found.withColumn("formatted", F.when(parse(plain) == F.col("turns"), plain).otherwise(render(safe)))
    same = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("turns are not recovered: conversation "), F.col("conv_id").cast("string"))))
    return found.select("conv_id", same.alias("formatted")).withColumn("loss_spans", loss_spans(F.col("formatted")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Describe formatted conversations by what is read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars
    and loss_sha256 (of the texts under the loss mask, unescaped), formatted_chars.
    """
    turns = parse(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"], s["length"]))), "")
    return formatted.withColumn("learnt", learnt).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
