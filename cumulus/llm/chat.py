"""Conversations formatted as training windows within a token budget.

Prefix sums of turn sizes place every turn: the running total at which a turn starts tells its window, so windows
begin and end between turns.  Each window opens with the conversation's system turn, repeats the last
turns before it up to a limit, and goes on with its own turns.  Only a window's own assistant turns count
towards the loss; repeated ones are context.

Turns are marked `<|im_start|>role<|im_sep|>text<|im_end|>`.  Inside roles and texts every `<|` gets a backslash between
its characters (one more if there are some already), so no text can open a mark and reading takes it back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def size_in_tokens(text: Column) -> Column:
    """An estimate without a vocabulary, which rare scripts and emoji can exceed: a token for every three bytes, and four for the marks."""
    return F.ceil(F.octet_length(text) / 3) + 4


def windows(turns: DataFrame, budget: int = 2048, history: int = 256, conv_col: str = "conv_id", turn_col: str = "turn",
            role_col: str = "role", text_col: str = "text", loss_role: str = "assistant", stretch: int = 1024,
            tokens_col: str | None = None) -> DataFrame:
    """(conv, window, text, loss, repeated, tokens): the formatted windows of every conversation.

    `loss` lists the spans of `text` (start from 1, and length, in characters) that are learnt.  `repeated` counts the leading
    turns that repeat earlier ones.  `window` orders the windows of a conversation.  A window stays within `budget` unless a single turn does not fit.
    `tokens_col` holds each turn's real number of tokens with its marks; without it, or where it is null, `size_in_tokens` estimates it.

    Null texts and roles count as empty.  Turns without a conversation form one conversation; turns with
    equal numbers are ordered by role and text, and those without a number come first.  Repeated rows are repeated turns.
    Conversations of any length are handled in stretches of turn numbers, so none is brought into one task.
    """
    counted = F.col(tokens_col).cast("long") if tokens_col else F.lit(None).cast("long")
    rows = turns.select(
        counted.alias("counted"),
        F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(
        "conv", "turn", "role", "text", F.coalesce(F.floor(F.col("turn") / stretch), F.lit(-2**62)).alias("part"),
        F.coalesce("counted", size_in_tokens(F.col("text"))).alias("size"))
    # What precedes each stretch, and the system turn if the conversation opens with one.
    order = F.struct("turn", "role", "text")
    parts = Window.partitionBy("conv").orderBy("part")
    stretches = rows.groupBy("conv", "part").agg(
        F.sum("size").alias("sum"), F.min(F.struct(order.alias("at"), "size")).alias("first")).select(
        "conv", "part", F.coalesce(F.sum("sum").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("past"),
        F.first("first").over(parts.rowsBetween(Window.unboundedPreceding, 0)).alias("first"))
    stretches = stretches.select("conv", "part", "past", F.when(F.col("first.at.role") == "system", F.col("first")).alias("system"))
    within = Window.partitionBy("conv", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("sum", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(stretches.select("conv", "part", "past", F.coalesce("system.size", F.lit(0)).alias("lead")), ["conv", "part"])
              .withColumn("at", F.col("past") + F.col("sum")))
    # Half the room for new turns is one cell: turns that start in a cell fit together, unless one is
    # longer than a cell; it stands alone, after the others of its cell.
    cell = F.greatest(F.floor((F.lit(budget - history) - F.col("lead")) / 2), F.lit(1))
    placed = placed.select("conv", "part", "at", "size", "role", "text", F.struct(
        F.floor(F.col("at") / cell).alias("cell"), (F.col("size") > cell).alias("long")).alias("window"))
    own = placed.select("conv", "window", F.struct("at", F.lit(True).alias("own"), "role", "text", "size").alias("turn"))
    later = (placed.groupBy("conv", "window").agg(F.min(F.struct("at", "part")).alias("begin")).where("begin.at > 0")
             .select("conv", "window", F.col("begin.at").alias("begin"), F.col("begin.part").alias("part"))
             .join(stretches.select("conv", "part", "system"), ["conv", "part"]))
    system = later.where("system is not null").select("conv", "window", F.struct(
        F.lit(-1).cast("long").alias("at"), F.lit(False).alias("own"), F.col("system.at.role").alias("role"),
        F.col("system.at.text").alias("text"), F.col("system.size").alias("size")).alias("turn"))
    near = F.explode(F.array(F.floor(F.col("begin") / history), F.floor(F.col("begin") / history) - 1))
    asked = later.select("conv", "window", "begin", (F.col("system").isNotNull()).alias("led"), near.alias("span"))
    past = (placed.drop("window").withColumn("span", F.floor(F.col("at") / history)).join(asked, ["conv", "span"])
            .where((F.col("at") < F.col("begin")) & (F.col("at") >= F.col("begin") - history) & ~(F.col("led") & (F.col("at") == 0)))
            .select("conv", "window", F.struct("at", F.lit(False).alias("own"), "role", "text", "size").alias("turn")))
    gathered = own.unionByName(system).unionByName(past).groupBy("conv", "window").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    opening = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t.role), F.lit(SEP)))
    marked = gathered.select("conv", "window", "turns", opening.alias("opening"), F.transform("turns", lambda t: escape(t.text)).alias("texts"))
    lengths = marked.withColumn("sizes", F.transform("texts", lambda t, i: F.length(t) + F.length(F.get("opening", i)) + len(END)))
    spans = F.transform("turns", lambda t, i: F.struct(
        (F.aggregate(F.slice("sizes", 1, i), F.lit(0), lambda a, b: a + b) + F.length(F.get("opening", i)) + 1).alias("start"),
        F.length(F.get("texts", i)).alias("length"), (t.own & (t.role == loss_role)).alias("learnt")))
    return lengths.select(
        F.col("conv.id").alias("conv"), "window",
        F.array_join(F.zip_with("opening", "texts", lambda a, b: F.concat(a, b, F.lit(END))), "").alias("text"),
        F.transform(F.filter(spans, lambda s: s.learnt), lambda s: F.struct(s.start, s.length)).alias("loss"),
        F.size(F.filter("turns", lambda t: ~t.own)).alias("repeated"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t.size).alias("tokens"))


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv, window, chars, turns, learnt) out of the windows' text alone: their own turns, and the texts under the loss spans."""
    pieces = F.split("text", r"<\|im_end\|>")
    pieces = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), SEP, 1)).alias("role"),
        unescape(F.substring_index(p, SEP, -1)).alias("text")))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s.start, s.length)))
    return formatted.select("conv", "window", F.length("text").cast("long").alias("chars"), turns.alias("turns"), learnt.alias("learnt"))
