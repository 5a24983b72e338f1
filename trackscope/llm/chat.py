"""Conversations as training text, checked by parsing the text back.

A turn is ``[INST] text [/INST]`` for a user, ``<s>text</s>`` for an
assistant, ``<<SYS>>text<</SYS>>`` for a system message and ``<<ROLE
name>>text<</ROLE>>`` for any other role. A turn that the parser does not
give back as it was, because its text holds one of these control strings, is
written escaped: a backslash after each control string's first character,
one more if some are there already. Unescaping takes one off. Escaped turns
are parsed again, and so is every whole conversation: text that doesn't give
back its turns is an error, never output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What follows the first character, < or [, of a control string.
_REST = r"(?=/?s>|/?INST\]|</?SYS>>|</?ROLE)"
_TURN = r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|<<ROLE [^>]*>>.*?<</ROLE>>"
_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
_OTHER_END = "<</ROLE>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _opening(role: Column) -> Column:
    out = F.concat(F.lit("<<ROLE "), F.url_encode(role), F.lit(">>"))
    for name, (start, _) in _MARKS.items():
        out = F.when(role == name, F.lit(start)).otherwise(out)
    return out


def _closing(role: Column) -> Column:
    out = F.lit(_OTHER_END)
    for name, (_, end) in _MARKS.items():
        out = F.when(role == name, F.lit(end)).otherwise(out)
    return out


def _parse_turn(turn: Column) -> Column:
    """The role and text of one turn's string; the text is null if it holds a bare control string."""
    role = F.url_decode(F.regexp_extract(turn, r"^<<ROLE ([^>]*)>>", 1))
    for name, (start, _) in _MARKS.items():
        role = F.when(turn.startswith(start), F.lit(name)).otherwise(role)
    start = F.length(F.regexp_extract(turn, r"^(\[INST\] |<s>|<<SYS>>|<<ROLE [^>]*>>)", 1))
    end = F.length(F.regexp_extract(turn, r"( \[/INST\]|</s>|<</SYS>>|<</ROLE>>)$", 1))
    inner = F.substring(turn, start + 1, F.length(turn) - start - end)
    text = F.when(~inner.rlike(r"[<\[]" + _REST), unescape(inner))
    return F.struct(role.alias("role"), text.alias("text"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _parse_turn)


def format_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    Turns stand in order of their number, then role and text; null numbers
    come first, null roles and texts are empty, repeated rows stay. Each span
    (start from 0, length) is one assistant text in ``formatted``, as escaped
    there. An empty table gives no rows.
    """
    turns = rows.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    turns = turns.withColumns({"opening": _opening(F.col("role")), "closing": _closing(F.col("role"))})
    source = F.array(F.struct("role", "text"))

    def gives_back(body: Column) -> Column:
        return parse(F.concat("opening", body, "closing")).eqNullSafe(source)

    written = turns.withColumn("body", F.when(gives_back(F.col("text")), F.col("text")).otherwise(escape(F.col("text"))))
    segments = written.withColumn("segment", F.concat("opening", "body", "closing"))

    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("segment")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("segment")
    placed = segments.select(
        "conv_id", "role", "text", "segment", F.row_number().over(in_order).alias("at"), (F.col("role") == "assistant").alias("loss"),
        (before + F.length("opening")).alias("start"), F.length("body").cast("long").alias("length"),
    )
    parts = F.array_sort(F.collect_list(F.struct("at", "segment", "loss", "start", "length", "role", "text")))
    whole = placed.groupBy("conv_id").agg(parts.alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: F.struct(p["start"], p["length"]))
    rendered = whole.select("conv_id", "parts", F.array_join("parts.segment", "").alias("formatted"), spans.alias("loss_spans"))
    turns_of = F.transform("parts", lambda p: F.struct(p["role"], p["text"]))
    identical = parse(F.col("formatted")) == turns_of
    failed = F.raise_error(F.concat(F.lit("the formatted text does not give back its turns: conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    return rendered.select("conv_id", F.when(identical, F.col("formatted")).otherwise(failed.cast("string")).alias("formatted"), "loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text holds: the turns' digest and the text under the loss mask."""
    taken = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    parsed = formatted.withColumns({"turns": parse(F.col("formatted")), "loss": F.array_join(taken, "")})
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
