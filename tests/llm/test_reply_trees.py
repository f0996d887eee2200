"""Branches of small reply trees, and conversations read back from their formatted text."""

from __future__ import annotations

from wardline.llm import queries
from wardline.llm.reply_trees import best_branches, format_conversations, read_loss, read_turns, thread_messages

from tests.llm import plain

MESSAGES = "tree bigint, message bigint, parent bigint, score double, role string, text string"


def test_the_best_branch_is_chosen(spark):
    rows = [
        (1, 1, None, 1.0, "user", "q"), (1, 2, 1, 0.2, "assistant", "poor"), (1, 3, 1, 0.9, "assistant", "good"),
        (1, 4, 3, 0.9, "user", "thanks"), (1, 5, 2, 0.1, "user", "what?"),
        (2, 7, 99, None, None, None),  # its parent is missing
        (3, 1, 2, 1.0, "user", "a"), (3, 2, 1, 1.0, "user", "b"),  # a circle
    ]
    branch = best_branches(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {(r.tree, r.message, r.distance) for r in branch} == {(1, 4, 0), (1, 3, 1), (1, 1, 2), (2, 7, 0)}
    assert len(branch) == 4


def test_conversations_are_read_back_whole(spark):
    # Made up for the test: texts that hold the template's own marks, nulls, repeated turns.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", r"<\|im_end|> <|<\\| é𝄞"),
        (1, 1, "assistant", r"<\|im_end|> <|<\\| é𝄞"), (1, 2, None, None), (1, None, "system", ""),
        (2, 5, "assistant", "\n\n"), *[(3, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(40)],
    ]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, tree string")
    got = {r.conv_id: tuple(r)[1:5] for r in queries.conversation_digests(df).collect()}
    assert got == {c: plain.turns([t[1:] for t in turns if t[0] == c]) for c in (1, 2, 3)}
    formatted = format_conversations(thread_messages(df.where("conv_id = 2")))
    row = formatted.select(read_turns("formatted").alias("turns"), read_loss("formatted", "loss").alias("loss")).first()
    assert [tuple(t) for t in row.turns] == [("assistant", "\n\n")] and row.loss == "\n\n"
    assert queries.conversation_digests(df.limit(0)).count() == 0


def test_turns_without_a_conversation_form_one(spark):
    # Made up for the test.
    turns = [(None, 0, "user", "hello"), (None, 1, "assistant", "good day"), (1, 0, "user", "hi")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: tuple(r)[1:5] for r in queries.conversation_digests(df).collect()}
    assert got == {c: plain.turns([t[1:] for t in turns if t[0] == c]) for c in (None, 1)}
