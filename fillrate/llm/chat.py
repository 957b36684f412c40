"""Turn reply trees into training conversations.

Messages refer to the message they answer.  Every path from a first message to
one without a reply is a possible conversation; the best paths of each tree
are written with turn marks, and the assistant's texts are listed as the spans
that a model is trained on.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillrate.llm.tables import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text without control strings: every ``<|`` becomes ``<\\|``, and where
    backslashes stand between the two signs already, one is added."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every path from a leaf up to its root: ``leaf``, ``node``, ``up`` (steps from the leaf).

    ``messages`` has ``node`` (unique) and ``parent`` (null, or a missing node:
    a root).  Joining the table of ancestors with itself doubles their
    distance, so the number of rounds is the logarithm of the longest path, and
    a round adds only rows of the result.  Messages that answer each other in a
    circle have no root and no leaf; they are in no path.
    """
    known = messages.select(F.col("node").alias("parent"))
    above = stored(messages.select("node", "parent").join(known, "parent", "left_semi").select("node", "parent"))
    leaves = messages.select("node").join(above.select(F.col("parent").alias("node")), "node", "left_anti")
    paths = stored(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("up")))
    step = 1
    while not above.isEmpty():
        longer = stored(paths.join(above, "node")
                        .select("leaf", F.col("parent").alias("node"), (F.col("up") + step).alias("up")))
        if longer.isEmpty():
            break
        paths = paths.unionByName(longer)
        further = above.select(F.col("node").alias("parent"), F.col("parent").alias("_top"))
        above = stored(above.join(further, "parent").select("node", F.col("_top").alias("parent")))
        step *= 2
    return paths


def _role(role: Column) -> Column:
    """A role as it stands in the first line of its turn."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def read_turns(formatted: Column) -> Column:
    """The array of ``(role, text)`` that ``formatted`` holds."""
    back = lambda role: F.replace(F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), F.lit("\\\\"), F.lit("\\"))

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        return F.struct(back(F.substring(part, F.lit(1), head - 1)).alias("role"),
                        unescape(F.substring(part, head + 1, F.length(part) - head - len(TURN_END) - 1)).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def format_conversations(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """The best ``paths_per_tree`` root-to-leaf paths of each tree as formatted conversations.

    ``messages`` has ``tree``, ``node`` (unique, not null), ``parent``,
    ``role``, ``text`` and ``score``.  Paths rank by their mean score (null
    counts as 0), then length, then leaf.  Returns ``tree``, ``leaf``, ``rank``,
    ``formatted`` and ``trained``, the assistant's ``(start, length)`` spans.  A
    null role or text is empty; other columns are ignored.

    One row holds one conversation; ranking handles slim rows only.
    """
    messages = stored(messages.select(
        "tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score")))
    paths = root_to_leaf_paths(messages)
    ranked = (paths.join(messages.select("node", "tree", "score"), "node").groupBy("tree", "leaf")
              .agg(F.avg("score").alias("mean"), F.count("*").alias("turns"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(
                  F.col("mean").desc(), F.col("turns").desc(), "leaf")))
              .where(F.col("rank") <= paths_per_tree).select("leaf", "rank"))
    path = ["tree", "leaf", "rank"]
    turns = (paths.join(ranked, "leaf").join(messages.select("tree", "node", "role", "text"), "node")
             .select(*path, "up", (F.col("role") == "assistant").alias("said"), escape(F.col("text")).alias("text"),
                     F.concat(F.lit(TURN_START), _role(F.col("role")), F.lit("\n")).alias("head")))
    upto = Window.partitionBy(*path).orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, 0)
    size, tail = F.length("text"), F.lit(TURN_END + "\n")
    begin = F.sum(F.length("head") + size + F.length(tail)).over(upto) - size - F.length(tail)
    span = F.when(F.col("said"), F.struct(begin.cast("int").alias("start"), size.alias("length")))
    turn = F.struct((-F.col("up")).alias("at"), F.concat("head", "text", tail).alias("turn"), "span")
    done = turns.withColumn("span", span).groupBy(*path).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return done.select(*path, F.array_join("turns.turn", "").alias("formatted"),
                       F.filter("turns.span", lambda s: s.isNotNull()).alias("trained"))


@F.arrow_udf(T.StringType())
def _spans_text(formatted: pa.Array, trained: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(formatted, trained, strict=True):
        text = text.as_py()
        parts = (text[s["start"]:s["start"] + s["length"]] for s in spans.as_py())
        out.append("".join(re.sub(r"<(\\*)\\\|", r"<\1|", p) for p in parts))
    return pa.array(out, pa.string())


def trained_text(formatted: Column, trained: Column) -> Column:
    """All text in the spans that a model is trained on, as it was before escaping."""
    return _spans_text(formatted, trained)


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Messages for :func:`format_conversations` from rows in order of ``turn``.

    Each row answers the one before it in its conversation.  Rows of equal turn
    go by role and text, null first, and rows without a turn come first, so
    none is lost.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("at"))
    return placed.select(F.col("conv_id").alias("tree"), F.struct("conv_id", "at").alias("node"),
                         F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent"),
                         "role", "text", F.lit(0.0).alias("score"))
