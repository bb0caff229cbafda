"""Chat transcripts from trees of replies.

Messages name the message they answer. Every path from a first message to one
without replies is a branch. Branches are ranked by their total scores, and each
of the best, as many as the caller wants, is formatted as one conversation.

Branches are found by self-joins that double the distance they look back, so a
thread of a thousand replies takes ten joins. No group holds more than the
messages of one conversation, which is one row of the result anyway; ranking
sorts the last messages of a tree.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.stored import stored
from skytrace.session import importable

#: Marks of the template. A text can't hold them: "<|" is written "<\\|" inside texts.
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """`text` without any "<|": one more backslash between "<" and "|"."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def best_branches(messages: DataFrame, most: int | None = 1) -> DataFrame:
    """The messages on the `most` best branches of each tree (None: on all), with
    the rank of their branch from 1 and their depth from 0.

    `messages` has tree_id, message_id, parent_id (null, or not a message of the
    tree, for a first message), role, text and score (null counts as 0). Of
    equal total scores the longer branch wins, then the smallest last
    message_id. message_id must be unique in its tree. Messages that answer
    each other in a circle, or have no tree_id or message_id, belong to no
    branch and are left out. Other columns stay, except that any named branch or
    depth give way to the new ones.
    """
    nodes = stored(
        messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), "chat-nodes"
    )
    parents = nodes.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    linked = nodes.withColumnRenamed("parent_id", "up").join(parents, ["tree_id", "up"], "left")
    # up: the ancestor `hops` above, null once the first message is passed; total: scores below it.
    climb = stored(
        linked.select("tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"),
                      F.lit(1).alias("hops"), F.col("score").alias("total")),
        "chat-climb",
    )
    # Trees leave the search when all their messages have reached the first one, so
    # a long thread costs the short ones no further rounds.
    found, jumps, limit = [], [climb], max(1, nodes.count()).bit_length() + 1
    while len(jumps) <= limit:
        trees = climb.where("up is not null").select("tree_id").distinct()
        if trees.isEmpty():
            break
        found.append(climb.join(trees, "tree_id", "left_anti"))
        climb = climb.join(trees, "tree_id", "left_semi")
        above = climb.select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"), F.col("total").alias("rest")
        )
        higher = climb.where("up is not null").join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            (F.col("total") + F.coalesce("rest", F.lit(0.0))).alias("total"),
        )
        climb = stored(climb.where("up is null").unionByName(higher), "chat-climb")
        jumps.append(climb)
    paths = reduce(DataFrame.unionByName, found, climb)

    answered = nodes.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = paths.where("up is null").join(answered, ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy((-F.col("total")).asc(), (-F.col("hops")).asc(), "message_id")
    best = leaves.withColumn("branch", F.row_number().over(order))
    if most is not None:
        best = best.where(F.col("branch") <= most)
    best = best.select("tree_id", "branch", "message_id", (F.col("hops") - 1).cast("int").alias("depth"))
    # Collect each branch: with jumps of 2**k, 2**(k-1), ... 1 from all members found so far.
    members = [stored(best, "chat-branch")]
    for k in range(len(jumps) - 1, -1, -1):
        jump = jumps[k].where("up is not null").select("tree_id", "message_id", "up")
        members.append(stored(reduce(DataFrame.unionByName, members).join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "branch", F.col("up").alias("message_id"), (F.col("depth") - 2**k).cast("int").alias("depth")
        ), "chat-branch"))
    return reduce(DataFrame.unionByName, members).join(messages.drop("branch", "depth"), ["tree_id", "message_id"])


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """tree_id, branch, `formatted` and `loss_spans`, one row for each conversation.

    `turns` has tree_id, branch, depth, role and text; null roles and texts count as
    empty. `loss_spans` are (start, length) in code points of the texts written
    by `trained_role`, which a model learns to produce.
    """
    turn = turns.select(
        "tree_id", "branch", "depth",
        F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(BODY)).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == trained_role, F.lit(False)).alias("trained"),
    )
    before = Window.partitionBy("tree_id", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.length("head") + F.length("body") + len(END)
    placed = turn.withColumn("start", F.coalesce(F.sum(whole).over(before), F.lit(0)) + F.length("head"))
    span = F.struct(F.col("start"), F.length("body").alias("length"))
    written = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("written"))
    rows = placed.groupBy("tree_id", "branch").agg(
        F.array_sort(F.collect_list(written)).alias("t"), F.array_sort(F.collect_list(F.when(F.col("trained"), span))).alias("loss_spans")
    )
    return rows.select("tree_id", "branch", F.array_join(F.col("t.written"), "").alias("formatted"), "loss_spans")


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, len(TURN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescaped(F.substring_index(part, BODY, -1)).alias("text"),
    ))


def _cut_out(formatted: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    return pd.Series([
        [text[a : a + n] for a, n in zip(own, sizes)] for text, own, sizes in zip(formatted, starts, lengths)
    ], dtype=object)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, in order, as it was before formatting.

    The spans are cut out in Python, where a place in a text is found without
    counting its characters from the start, which Spark does for each span.
    """
    cut = F.pandas_udf(_cut_out, "array<string>")(formatted, loss_spans["start"], loss_spans["length"])
    return F.array_join(F.transform(cut, unescaped), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text.

    `conversations` has tree_id, formatted and loss_spans.
    """
    turns = importable(conversations).select("tree_id", "formatted", "loss_spans", parsed_turns(F.col("formatted")).alias("turns"))
    learnt = turns.withColumn("learnt", trained_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return learnt.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as trees in which each turn answers the one before.

    Rows of one conversation follow `turn`; equal turns follow role and text,
    and a null comes first.
    """
    rows = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))).alias("t"))
    turns = rows.select(F.col("conv_id").alias("tree_id"), F.posexplode("t").alias("message_id", "t"))
    return turns.select(
        "tree_id", "message_id", F.when(F.col("message_id") > 0, F.col("message_id") - 1).alias("parent_id"),
        "t.role", "t.text", F.lit(0.0).alias("score"),
    )
