"""Best-fit packing of token pieces into sequences of fixed capacity.

Packing is hierarchical. Pieces are dealt into groups of bounded size, and each
group is packed best-fit, longest piece first. Sequences that are nearly full
are final. The others go on as items: they are dealt into fewer groups and
packed again, until one group holds them all or packing them no longer helps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.stored import stored
from skytrace.llm.subwords import encoder
from skytrace.llm.workers import map_batches, map_groups

CAPACITY = 2048
#: Items packed together by one task; the memory of a task is a few dozen bytes for each.
GROUP_ITEMS = 8_000
#: A sequence with fewer free places is final.
NEARLY_FULL = 4
#: Rounds end when one saves a smaller share of the open sequences.
LEAST_GAIN = 0.02


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The pieces of every tokenised text: doc_id, piece, start, length, ids_crc32.

    A text's ids are followed by `end_id`. Texts with more than `capacity` ids
    are cut into pieces of that length, of which the first may be shorter. A
    null text counts as empty and is one piece of one id. Every input row is
    cut by itself, repeated rows included.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = []
                for k, text in enumerate(part.column(1)):
                    data = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4").tobytes()
                    n = len(data) // 4
                    first = n % capacity or capacity
                    edges = [0, *range(first, n + 1, capacity)]
                    rows += [
                        (k, piece, a, b - a, zlib.crc32(data[4 * a : 4 * b]))
                        for piece, (a, b) in enumerate(zip(edges, edges[1:]))
                    ]
                row, *columns = (np.array(column, np.int64) for column in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each item, and the fill of each bin.

    Longest items first, each into the open bin that it fills best. Bins are
    kept by free places, and a bit mask tells which counts have any.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    fill: list[int] = []
    mask = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        enough = mask >> length
        if enough:
            free = (enough & -enough).bit_length() - 1 + length
            b = with_free[free].pop()
            if not with_free[free]:
                mask &= ~(1 << free)
        else:
            free, b = capacity, len(fill)
            fill.append(0)
        bins[k], offsets[k] = b, fill[b]
        fill[b] += length
        with_free[free - length].append(b)
        mask |= 1 << (free - length)
    return bins, offsets, np.array(fill, np.int64)


def _packed(items: DataFrame, groups: int, round_no: int, capacity: int, order: list[str]) -> DataFrame:
    """`items` with the bin that their group puts them in, its fill and their offset."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in order])  # the same result when a task runs again
        group = table.column("group")[0].as_py()
        bins, offsets, fill = best_fit(table.column("length").to_numpy(), capacity)
        named = (round_no << 56) + (group << 24) + bins
        out = table.drop_columns(["group"])
        for name, values in (("bin", named), ("offset", offsets), ("fill", fill[bins])):
            out = out.append_column(name, pa.array(values))
        return out

    dealt = items.withColumn("group", F.pmod(F.xxhash64(*order, F.lit(round_no)), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return map_groups(dealt, ["group"], pack, f"{fields}, bin long, offset long, fill long")


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS) -> DataFrame:
    """`pieces` with sequence_id and offset: their place in sequences of at most
    `capacity` tokens, filled from 0 without gaps.

    Needs the columns of `token_pieces`; `length` must not exceed `capacity`.
    Equal rows are pieces of their own. An empty table stays empty.
    """
    pieces = stored(pieces, "packing-pieces")
    groups = max(1, -(-pieces.count() // group_items))
    placed = stored(_packed(pieces, groups, 0, capacity, ["doc_id", "piece", "ids_crc32"]), "packing-placed")

    open_bins = placed.where(F.col("fill") < capacity - NEARLY_FULL).groupBy("bin").agg(F.max("fill").alias("length"))
    open_bins = stored(open_bins.select("bin", "length"), "packing-open")
    # What has become of each bin that went on: the bin it is in now, and where in it.
    moved = open_bins.select(F.col("bin").alias("was"), F.col("bin").alias("now"), F.lit(0).cast("long").alias("shift"))
    count, round_no = open_bins.count(), 1
    while count > 1:
        groups = -(-count // group_items)
        items = open_bins.select(F.col("bin").alias("now"), "length")
        again = stored(_packed(items, groups, round_no, capacity, ["now"]), "packing-round")
        step = again.select("now", F.col("bin").alias("next"), "offset")
        moved = stored(
            moved.join(step, "now", "left").select(
                "was", F.coalesce("next", "now").alias("now"), (F.col("shift") + F.coalesce("offset", F.lit(0))).alias("shift")
            ),
            "packing-moved",
        )
        open_bins = again.where(F.col("fill") < capacity - NEARLY_FULL).groupBy("bin").agg(F.max("fill").alias("length"))
        open_bins = stored(open_bins.select("bin", "length"), "packing-open")
        left = open_bins.count()
        if groups == 1 or count - left < LEAST_GAIN * count:
            break
        count, round_no = left, round_no + 1

    return placed.join(moved, placed["bin"] == moved["was"], "left").select(
        *(placed[c] for c in pieces.columns),
        F.coalesce("now", "bin").alias("sequence_id"),
        (placed["offset"] + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
