"""Chat transcripts against a plain Python version. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from skytrace.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
CONVERSATIONS = {
    1: [(0, "user", "hi"), (1, "assistant", "<|end|> and \\ <\\|text|>"), (2, "user", None), (3, "assistant", "Lé \U0001f600")],
    2: [(5, None, "only"), (9, "assistant", "")],
    3: [(0, "assistant", "first"), (0, "assistant", "first"), (0, "user", "second"), (None, "system", "no turn")],  # repeated and tied rows
    None: [(0, "assistant", "no id")],
}


def expected(rows):
    """(n_turns, turns digest, learnt characters, their digest) of one conversation."""
    turns = sorted((-(2**63) if t is None else t, role or "", text or "") for t, role, text in rows)
    lines = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    learnt = "".join(text for _, role, text in turns if role == "assistant")
    sha = [hashlib.sha256(s.encode()).hexdigest() for s in (lines, learnt)]
    return len(turns), sha[0], len(learnt), sha[1]


def digests(rows):
    threads = chat.linear_threads(rows)
    made = chat.conversation_digests(chat.format_conversations(chat.best_branches(threads)))
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in made.collect()}


def test_linear_threads(spark):
    rows = spark.createDataFrame([(c, *t) for c, turns in CONVERSATIONS.items() for t in turns], SCHEMA)
    got = digests(rows.withColumn("branch", F.lit("extra")).withColumn("depth", F.lit("extra")))
    assert got == {c: expected(CONVERSATIONS[c]) for c in (1, 2, 3)}  # turns without a conversation are in none
    assert digests(rows.limit(0)) == {}


def test_clashing_columns_of_a_tree(spark):
    rows = [(1, 0, None, "user", "a", 0.0, "x", "y"), (1, 1, 0, "assistant", "b", 0.0, "x", "y")]
    messages = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double, branch string, depth string"
    )
    assert sorted((r.branch, r.depth, r.text) for r in chat.best_branches(messages).collect()) == [(1, 0, "a"), (1, 1, "b")]


def test_a_thread_of_20_000_turns(spark):
    long = [(k, "assistant" if k % 2 else "user", f"turn {k} <|") for k in range(20_000)]
    got = digests(spark.createDataFrame([(7, *t) for t in long], SCHEMA))
    assert got == {7: expected(long)}
