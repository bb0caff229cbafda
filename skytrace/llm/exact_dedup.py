"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after ASCII white space is deleted.
Groups are refined in steps, each cheaper to decide than the next:

1. the length of the squeezed text,
2. a hash of its first characters,
3. SHA-256 of the whole squeezed text, taken only where the first two agree
   with those of another document.

Only lengths and hashes are grouped; a text crosses a shuffle once, and only to
meet the groups that survived step 2. A group with a large share of all rows is
counted map-side and joined by a skew join, so no task receives it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.stored import stored

ASCII_SPACES = (" ", "\t", "\n", "\x0b", "\f", "\r")
HEAD_CHARS = 64


def squeezed(text: Column) -> Column:
    """`text` without ASCII white space; a null text counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in ASCII_SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def _sized(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    body = squeezed(F.col(text_col))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
        body.alias("body"),
    ).select(
        "doc_id", "n_chars", "body",
        F.length("body").alias("size"),
        F.xxhash64(F.substring("body", 1, HEAD_CHARS)).alias("head"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, content_sha256.

    Of equal texts the longest original (in code points) stays, then the one
    with the smallest id. `content_sha256` is null where length and head
    already prove that no other text is equal.

    Null texts count as empty, and all empty texts are one group. Every input
    row gives one output row: a row repeated with its id shares the verdict of
    its twin, and a row without an id ranks behind rows that have one and is
    kept only when its group has no other. Columns besides the two named are
    not read, whatever their names.
    """
    sized = _sized(docs, id_col, text_col)
    keys = stored(sized.drop("body"), "exact-dedup-keys")

    same_size = keys.groupBy("size").count().where("count > 1").select("size")
    same_head = (
        keys.join(same_size, "size", "left_semi").groupBy("size", "head").count().where("count > 1").select("size", "head")
    )
    same_head = stored(same_head, "exact-dedup-candidates")

    hashed = sized.join(same_head, ["size", "head"], "left_semi").select(
        "doc_id", "n_chars", F.sha2("body", 256).alias("content_sha256")
    )
    hashed = stored(hashed, "exact-dedup-hashes")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), (-F.col("n_chars")).alias("rank"), "doc_id"))
    groups = hashed.groupBy("content_sha256").agg(best.alias("best"), F.count("*").alias("group_size"))
    members = hashed.join(groups, "content_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "content_sha256"
    )
    alone = keys.join(same_head, ["size", "head"], "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(None).cast("string").alias("content_sha256"),
    )
    return members.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "content_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text another row keeps; all columns stay as they are.

    Rows without an id are never dropped, as nothing could name them.
    """
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped.distinct(), id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
