"""Components of documents that meet in buckets.

A search for similar documents puts each of them into several buckets, so that
linked ones share a bucket. A bucket can hold any share of all documents, so its
members meet in cells of bounded size. First each component sends one member to
one cell, which merges large groups of near copies in a few rounds. Then all
members that share a bucket across components meet, large buckets spread over a
grid of cells in which every such pair has one. That last round is exhaustive,
so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.components import component_labels
from skytrace.llm.id_filter import id_bit, id_bits, wanted
from skytrace.llm.stored import release, stored
from skytrace.llm.workers import map_batches, map_groups

#: Documents that meet in one cell, at most about twice as many.
CELL = 512

#: Compares the documents of a cell (doc_id, component and what else describes them).
#: Gives the new component of each component that a link merges into another.
Link = Callable[[pa.Table], dict[int, int]]


class Screen(NamedTuple):
    """A first look at a cell by short descriptions, so that long ones go only where they can matter."""

    described: DataFrame  # a row for each doc_id
    hopeful: Callable[[pa.Table], np.ndarray]  # which documents of a cell may be linked with another component


def shared_only(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one document."""
    bucket = Window.partitionBy("bucket")  # one shuffle, where a join with the buckets' sizes would need two
    ends = {"lo": F.min("doc_id").over(bucket), "hi": F.max("doc_id").over(bucket)}
    return members.withColumns(ends).where("lo < hi").drop(*ends)


def _screened(cells: DataFrame, keys: list[str], screen: Screen) -> DataFrame:
    """The rows of `cells` that may have a link to another component in their cell."""
    columns, hopeful = [*keys, "doc_id", "component"], screen.hopeful

    def sift(table: pa.Table) -> pa.Table:
        return table.filter(pa.array(hopeful(table))).select(columns)

    return map_groups(cells.join(screen.described, "doc_id"), keys, sift, ", ".join(f"{c} long" for c in columns))


def _different_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """`cells` without those that hold the same documents as another: similar ones share many buckets."""
    same = cells.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
    once = same.groupBy("n", "who").agg(F.min(F.struct(*keys)).alias("cell")).select("cell.*")
    return cells.join(once, keys, "left_semi")


def _of_cells(described: DataFrame, cells: DataFrame) -> DataFrame:
    """`described` without nearly all rows that no cell asks for, so that they needn't be shuffled."""
    bits = described.sparkSession.sparkContext.broadcast(id_bits(cells.select("doc_id").distinct()))

    names = described.columns

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted(bits.value, batch.column("bit").to_numpy()))).select(names)

    schema = ", ".join(f"{name} {kind}" for name, kind in described.dtypes)
    return map_batches(described.withColumn("bit", id_bit(F.col("doc_id"))), sift, schema)


def _links(cells: DataFrame, described: DataFrame, keys: list[str], link: Link, screen: Screen | None) -> DataFrame:
    """The stored table (a, b): component a is linked with component b, from the documents that meet in each cell."""
    def compare(table: pa.Table) -> pa.Table:
        merged = link(table.sort_by("doc_id"))
        return pa.table({"a": pa.array(list(merged), pa.int64()), "b": pa.array(list(merged.values()), pa.int64())})

    screened = stored(_screened(cells, keys, screen), "buckets-screened") if screen else None
    if screen:
        cells, described = _different_cells(screened, keys), _of_cells(described, screened)
    merged = stored(map_groups(cells.join(described, "doc_id"), keys, compare, "a long, b long"), "buckets-merged")
    if screen:
        release(screened)
    return merged


def _across(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members, with their component, of buckets that more than one component has."""
    named = members.join(labels, "doc_id")
    live = named.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return named.join(live.select("bucket"), "bucket", "left_semi")


def _relabelled(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """`labels` with component a renamed to b, for (a, b) in `merged`."""
    renamed = merged.select(F.col("a").alias("component"), "b")
    return labels.join(renamed, "component", "left").select("doc_id", F.coalesce("b", "component").alias("component"))


def _merge_by_representatives(
    members: DataFrame, described: DataFrame, labels: DataFrame, link: Link, screen: Screen | None
) -> tuple[DataFrame, DataFrame]:
    """Merge components through one member of each until that brings little.

    Every component goes to one cell, so a cell's result renames its components
    without conflict. Returns the labels and the members that still share a
    bucket with another component. `labels` is released when others replace it.
    """
    round_no = 0
    while True:
        live = stored(_across(members, labels), "buckets-live")
        spread = F.struct(F.xxhash64("bucket", F.lit(round_no)), "bucket", F.xxhash64("doc_id", F.lit(round_no)), "doc_id")
        sent = live.groupBy("component").agg(F.min(spread).alias("s")).select("component", "s.bucket", "s.doc_id")
        sizes = sent.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        cells = sent.join(sizes, "bucket").withColumn(
            "chunk", F.pmod(F.xxhash64("component", F.lit(round_no)), F.ceil(F.col("n") / CELL))
        ).drop("n")
        merged = _links(cells, described, ["bucket", "chunk"], link, screen)
        gain = merged.count()
        if gain:
            before, labels = labels, stored(_relabelled(labels, merged), "buckets-labels")
            release(before, live)
        release(merged)
        left = labels.select("component").distinct().count()
        if gain <= left // 20:
            return labels, live if not gain else stored(_across(members, labels), "buckets-live")
        round_no += 1


def _merge_exhaustively(
    live: DataFrame, described: DataFrame, labels: DataFrame, link: Link, screen: Screen | None
) -> DataFrame:
    """Compare all members that share a bucket across components.

    A bucket's most frequent component needs no comparison with itself. Its
    members are spread over the columns of a grid of cells; each other member
    is in one row and in all of its columns, so it meets everyone. Buckets
    with the same members are compared once.
    """
    same = live.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who")
    )
    groups = same.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    main = live.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("m")
    ).select("bucket", F.col("m.component").alias("main"), F.col("m.count").alias("n_main"))
    grid = groups.join(main, "bucket").select(
        "bucket", "main", F.ceil(F.col("n") / CELL).alias("columns"), F.ceil((F.col("n") - F.col("n_main")) / CELL).alias("rows")
    )
    placed = live.join(grid, "bucket").select(
        "bucket", "doc_id", "component", "columns", "rows", (F.col("component") != F.col("main")).alias("other"),
        F.pmod(F.xxhash64("doc_id"), F.col("columns")).alias("column"), F.pmod(F.xxhash64("doc_id"), F.col("rows")).alias("row"),
    )
    down = placed.withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
    across = placed.where("other and columns > 1").withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)))
    keys = ["bucket", "row", "column"]
    cells = down.unionByName(across).select(*keys, "doc_id", "component").distinct()
    merged = _links(cells, described, keys, link, screen)
    renamed = component_labels(merged).toDF("a", "b")
    release(merged)
    return _relabelled(labels, renamed)


def merged_labels(members: DataFrame, described: DataFrame, link: Link, screen: Screen | None = None) -> DataFrame:
    """doc_id and component of every member, where links connect the members of a component.

    `members` says which doc_id is in which bucket; `described` has a row for
    each doc_id with what `link` needs to compare it. Both are read several times.
    With a `screen`, only documents that pass it are compared.
    """
    labels = stored(members.select("doc_id").distinct().withColumn("component", F.col("doc_id")), "buckets-labels")
    labels, live = _merge_by_representatives(members, described, labels, link, screen)
    if not live.isEmpty():
        before, labels = labels, stored(_merge_exhaustively(live, described, labels, link, screen), "buckets-labels")
        release(before)
    release(live)
    return labels
