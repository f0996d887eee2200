"""Turn trees of chat messages into one training conversation each.

A message may have several replies. The best branch of each tree, by the mean
score of its messages, is written as one conversation with marked turns. Paths
are followed by self-joins that double the distance to an ancestor each time, so a
thread of a thousand messages takes ten of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no mark can be read: every ``<|`` gets a backslash inside, or one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def thread_messages(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Messages of plain conversations, each a reply to the one before.

    Rows follow each other by turn (null first), then role and text; repeated
    rows stay repeated.
    """
    rows = turns.select(
        F.col(id_col).alias("tree"), F.col(turn_col).alias("turn"),
        F.col(role_col).alias("role"), F.col(text_col).alias("text"),
    )
    number = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "text")).cast("bigint")
    return rows.withColumn("message", number).select(
        "tree", "message", F.when(number > 1, number - 1).alias("parent"), F.lit(1.0).alias("score"), "role", "text"
    )


def best_branches(messages: DataFrame) -> DataFrame:
    """``tree``, ``message`` and ``distance`` from the leaf, for the best branch of each tree.

    A branch runs from a root to a message without replies; the mean score
    decides, then the length, then the smaller leaf number. A parent that isn't
    in the tree counts as none. Messages that reply to each other in a circle
    have no root and are left out. Messages without a tree form one of their own.
    """
    # Unlike a plain null, a struct that holds one is equal to its like in joins.
    messages = messages.withColumn("tree", F.struct("tree"))
    step = messages.select("tree", "message", F.col("parent").alias("above"), F.coalesce("score", F.lit(0.0)).alias("sum"), F.lit(1).alias("length"))
    known = messages.select("tree", F.col("message").alias("above"), F.lit(True).alias("known"))
    step = step.join(known, ["tree", "above"], "left").withColumn("above", F.when(F.col("known"), F.col("above"))).drop("known").checkpoint()
    parents, total = step.select("tree", F.col("above").alias("message")).distinct(), step.count()
    steps, reach = [], 1
    while reach <= total and not step.where("above is not null").isEmpty():
        going = step.where("above is not null")
        steps.append(going.select("tree", "message", "above"))
        upper = step.select("tree", F.col("message").alias("above"), F.col("above").alias("next"), F.col("sum").alias("more"), F.col("length").alias("longer"))
        further = going.join(upper, ["tree", "above"]).select(
            "tree", "message", F.col("next").alias("above"), (F.col("sum") + F.col("more")).alias("sum"), (F.col("length") + F.col("longer")).alias("length")
        )
        step = step.where("above is null").unionByName(further).checkpoint()
        reach *= 2
    leaves = step.where("above is null").join(parents, ["tree", "message"], "left_anti")
    best = leaves.groupBy("tree").agg(
        F.max(F.struct((F.col("sum") / F.col("length")).alias("mean"), "length", F.negative("message").alias("leaf"))).alias("best")
    )
    branch = best.select("tree", F.negative("best.leaf").alias("message"), F.lit(0).cast("bigint").alias("distance"))
    # Jumps of 1, 2, 4, ... put together give every distance once.
    for power, jump in enumerate(steps):
        further = branch.join(jump, ["tree", "message"]).select("tree", F.col("above").alias("message"), (F.col("distance") + 2**power).alias("distance"))
        branch = branch.union(further).checkpoint()
    return branch.withColumn("tree", F.col("tree.tree"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per tree: ``tree``, ``formatted`` and ``loss``, the spans to learn from.

    ``messages`` has tree, message (unique in a tree), parent, score, role and
    text. Spans hold the texts of assistant turns as code points of the output,
    the end exclusive. Null roles and texts are empty, line breaks in roles become
    blanks, and an empty table gives no rows. Messages without a tree form one
    conversation.
    """
    messages = messages.withColumn("tree", F.struct("tree"))
    role = F.translate(escaped(F.coalesce("role", F.lit(""))), "\n", " ")
    turns = messages.join(best_branches(messages), ["tree", "message"]).select(
        "tree", "distance", (F.col("role") == "assistant").alias("learnt"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escaped(F.coalesce("text", F.lit(""))).alias("body"),
    )
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END + "\n")))
    order = Window.partitionBy("tree").orderBy(F.desc("distance"))
    text_start = F.sum(F.length("turn")).over(order) - F.length("turn") + F.length("head")
    span = F.struct(text_start.alias("start"), (text_start + F.length("body")).alias("end"))
    turns = turns.withColumn("span", F.when(F.col("learnt"), span))
    parts = F.sort_array(F.collect_list(F.struct(F.negative("distance").alias("place"), "turn", "span")))
    return turns.groupBy("tree").agg(parts.alias("parts")).select(
        "tree.tree",
        F.array_join("parts.turn", "").alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss"),
    )


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation again: an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(
            unescaped(F.substr(part, F.lit(len(START) + 1), line - len(START) - 1)).alias("role"),
            unescaped(F.substr(part, line + 1)).alias("text"),
        )

    parts = F.split(F.col(formatted), r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(formatted: str, loss: str) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(loss, lambda s: unescaped(F.substr(F.col(formatted), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), ""
    )
