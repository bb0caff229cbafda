"""Near-duplicate documents: an exact Jaccard join on word shingles by signature trees.

Two documents are linked when the sets of their word shingles overlap by at least
a given share, by default 80 % of five-word shingles; linked documents form
components.

1. Documents with the same set are one set from here on.
2. A linked pair shares a shingle among the rarest of each set, 20 % at an overlap of 80 %. Rarity comes
   from a sketch of fixed size that counts every shingle of the corpus. Shingles
   that no two sets of similar size have among their rarest drop out, and with
   them most documents.
3. Sets that share such a shingle meet in cells of bounded size. First only their
   signatures go there, bitmaps of a few bits per shingle. A cell builds a tree of
   them: inner nodes hold the bitmaps of their children combined by OR and the range
   of their sizes. Traversing the tree against itself prunes pairs of nodes whose
   largest possible overlap is too small. Only sets that are left with a possible
   partner are sent to the cell whole, and compared exactly.
4. Cells are dealt out by `buckets`, which merges large groups of near copies
   first and then lets every pair meet that could still link two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.buckets import Screen, merged_labels, shared_only
from skytrace.llm.id_filter import id_bit, id_bits, wanted
from skytrace.llm.stored import release, shuffles_freed, stored
from skytrace.llm.words import Tokens, mixed, tokens
from skytrace.llm.workers import map_batches, map_groups


class Likeness(NamedTuple):
    """When two texts are near duplicates: 100 * intersection >= percent * union
    of their sets of shingles of `words` words."""

    words: int = 5
    percent: int = 80

    @property
    def band(self) -> float:
        """Width of a band of set sizes, as a logarithm: linked sets are at most one band apart."""
        return -math.log(self.percent / 100 - 0.001)


#: Counters of the sketch, one byte each, and how many of them travel in one row.
COUNTERS, COUNTER_ROW = 1 << 24, 1 << 17
FAN_OUT = 8
#: Odd multipliers of a word by its place in a shingle.
_STEPS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(t: Tokens, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; those of a shorter text are one."""
    words = t.hashes()
    n = max(0, len(words) - size + 1)
    windows = mixed(sum((words[k : k + n] * _STEPS[k] for k in range(size)), np.zeros(n, np.uint64)))
    for a, b in zip(t.first[:-1].tolist(), t.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(windows[a : b - size + 1])
        elif b > a:
            yield mixed(np.array([(words[a:b] * _STEPS[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield words[:0]


def signature(own: np.ndarray) -> np.ndarray:
    """A bitmap, as 64-bit words, in which each hash of a set marks a place: two to four places a hash, at most 65,536."""
    places = 1 << int(np.clip((2 * len(own)).bit_length(), 6, 16))
    marked = np.zeros(places, np.uint8)
    marked[(own % np.uint64(places)).astype(np.int64)] = 1
    return np.packbits(marked, bitorder="little").view(np.uint64)


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, in how many documents its shingles occur, 255 for more; of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            for t in tokens(batch.column("text"), lower=True):
                slots = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(t, size)]) % np.uint64(COUNTERS)
                slots, often = np.unique(slots.astype(np.int64), return_counts=True)
                total[slots] = np.minimum(total[slots] + often, 255)
        rows = range(COUNTERS // COUNTER_ROW)
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(rows, pa.int32()), "counts": [total[k * COUNTER_ROW : (k + 1) * COUNTER_ROW].tobytes() for k in rows]
        })

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTER_ROW, np.int64)
        for part in parts:
            for counts in part.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint8)
        counts = np.minimum(total, 255).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_pydict({"row": pa.array([key[0].as_py()], pa.int32()), "counts": [counts]})

    with shuffles_freed(docs.sparkSession):
        partial = map_batches(docs.select("text"), count, "row int, counts binary")
        rows = map_groups(partial, ["row"], add, "row int, counts binary").collect()  # 16 MB at any size of the corpus
    return np.concatenate([np.frombuffer(r["counts"], np.uint8) for r in sorted(rows, key=lambda r: r["row"])])


def rare_shingles(docs: DataFrame, counts: np.ndarray, like: Likeness) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set (name_a, name_b) and its rarest shingles.

    If two sets are linked, the first shingle that they share, in order of
    rarity, is among the rarest of both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in tokens(batch.column("text"), lower=True):
                sizes, names, rare = [], [], []
                for own in shingle_sets(t, like.words):
                    n = len(own)
                    keep = n - -(-like.percent * n // 100) + 1 if n else 0
                    often = shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)]
                    sizes.append(n)
                    names.append((own.sum(dtype=np.uint64), mixed(own ^ _STEPS[0]).sum(dtype=np.uint64)))
                    rare.append(own[np.lexsort((own, often))[:keep]].view(np.int64))
                name = np.array(names, np.uint64).reshape(-1, 2).view(np.int64)
                ends = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[t.rows.start : t.rows.stop], pa.array(sizes, pa.int64()), pa.array(name[:, 0]),
                     pa.array(name[:, 1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))],
                    ["doc_id", "n_shingles", "name_a", "name_b", "rare"],
                )

    return map_batches(docs, choose, "doc_id long, n_shingles long, name_a long, name_b long, rare array<long>")


class SignatureTree:
    """Signatures of shingle sets under nodes that combine them."""

    def __init__(self, signatures: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.percent = percent
        width = min(map(len, signatures))  # longer bitmaps are folded to the shortest
        leaves = np.stack([np.bitwise_or.reduce(s.reshape(-1, width), axis=0) for s in signatures])
        # Of a level: bitmaps, smallest and largest size, and most shingles that share a bit with another.
        hidden = sizes - np.bitwise_count(leaves).sum(1)
        self.levels = [(leaves, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(bitmaps), FAN_OUT)
            self.levels.append((
                np.bitwise_or.reduceat(bitmaps, starts), np.minimum.reduceat(least, starts),
                np.maximum.reduceat(most, starts), np.maximum.reduceat(hidden, starts),
            ))

    def _may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any set under node a and any under node b can overlap enough."""
        bitmaps, least, most, hidden = self.levels[level]
        fits = (100 * most[a] >= self.percent * least[b]) & (100 * most[b] >= self.percent * least[a])
        for part in np.array_split(np.flatnonzero(fits), 1 + len(a) * bitmaps.shape[1] // 500_000):
            x, y = a[part], b[part]
            overlap = np.bitwise_count(bitmaps[x] & bitmaps[y]).sum(1) + np.minimum(hidden[x], hidden[y])
            fits[part] = (100 + self.percent) * overlap >= self.percent * (least[x] + least[y])
        return fits

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of leaves that may be linked, found by traversing the tree against itself."""
        a = b = np.zeros(1, np.int64)
        steps = np.arange(FAN_OUT)
        for level in range(len(self.levels) - 2, -1, -1):
            n = len(self.levels[level][0])
            x = (a[:, None, None] * FAN_OUT + steps[:, None] + 0 * steps).ravel()
            y = (b[:, None, None] * FAN_OUT + steps + 0 * steps[:, None]).ravel()
            real = (x < n) & (y < n) & (x <= y if level else x < y)
            a, b = x[real], y[real]
            fits = self._may_link(level, a, b)
            a, b = a[fits], b[fits]
        return (a, b) if len(self.levels) > 1 else (a[:0], b[:0])


def possible_pairs(signatures: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that may be linked, by their signatures and sizes."""
    order = np.lexsort(([int(s[0]) for s in signatures], sizes))  # similar sets side by side
    a, b = SignatureTree([signatures[k] for k in order], sizes[order], percent).pairs()
    return order[a], order[b]


def with_possible_partner(components: np.ndarray, signatures: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be linked with one of another component."""
    a, b = possible_pairs(signatures, sizes, percent)
    apart = components[a] != components[b]
    found = np.zeros(len(sizes), bool)
    found[a[apart]] = found[b[apart]] = True
    return found


def merged_components(components: list[int], sets: list[np.ndarray], percent: int) -> dict[int, int]:
    """For the components that links between the sets merge, the smallest of those they end up with."""
    root = {c: c for c in components}

    def find(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    pairs = possible_pairs([signature(s) for s in sets], np.array([len(s) for s in sets]), percent)
    for a, b in zip(*(side.tolist() for side in pairs)):
        x, y = find(components[a]), find(components[b])
        if x == y:
            continue
        small, large = sorted((sets[a], sets[b]), key=len)
        at = np.searchsorted(large, small)
        common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
        if 100 * common >= percent * (len(small) + len(large) - common):
            root[max(x, y)] = min(x, y)
    return {c: find(c) for c in root if find(c) != c}


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Likeness = Likeness()
) -> DataFrame:
    """One row per input row: doc_id, n_shingles and component_id, the smallest id
    that links lead to.

    Null and empty texts have no shingles and are linked with nothing, not even
    with each other. Ids should be unique whole numbers: rows repeated with
    their id are each returned, and a row without an id has no component.
    """
    rows = _documents(docs, id_col, text_col)
    chosen = stored(rare_shingles(rows, shingle_counts(rows, like.words), like), "jaccard-rare")
    named = chosen.where("n_shingles > 0 and doc_id is not null")
    first = stored(named.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("first_id")), "jaccard-sets")

    members = named.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").distinct().select(
        "doc_id", F.floor(F.log("n_shingles") / like.band).alias("band"), F.explode("rare").alias("bucket")
    )
    near = stored(shared_only(members), "jaccard-members")
    rare, chosen = chosen, stored(chosen.drop("rare"), "jaccard-named")
    release(rare)
    # Sets in one band or neighbouring ones may be close enough in size: each is in its own band and the next.
    members = near.select("doc_id", F.explode(F.array("band", F.col("band") + 1)).alias("band"), "bucket").select(
        "doc_id", F.xxhash64("bucket", "band").alias("bucket")
    )
    members = stored(shared_only(members), "jaccard-members")
    release(near)
    bits = docs.sparkSession.sparkContext.broadcast(id_bits(members.select("doc_id").distinct()))

    def write_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(bits.value, batch.column("bit").to_numpy())))
            for t in tokens(batch.column("text"), lower=True):
                own = list(shingle_sets(t, like.words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[t.rows.start : t.rows.stop], pa.array([len(s) for s in own], pa.int64()),
                     pa.array([signature(s).tobytes() for s in own], pa.binary()), pa.array([s.tobytes() for s in own], pa.binary())],
                    ["doc_id", "size", "signature", "shingles"],
                )

    given = rows.where("doc_id is not null").withColumn("bit", id_bit(F.col("doc_id")))
    sets = stored(map_batches(given, write_sets, "doc_id long, size long, signature binary, shingles binary"), "jaccard-shingles")

    def hopeful(cell: pa.Table) -> np.ndarray:
        signatures = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("signature")]
        return with_possible_partner(cell.column("component").to_numpy(), signatures, cell.column("size").to_numpy(), like.percent)

    def link(cell: pa.Table) -> dict[int, int]:
        shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
        return merged_components(cell.column("component").to_pylist(), shingles, like.percent)

    screen = Screen(sets.select("doc_id", "size", "signature"), hopeful)
    labels = merged_labels(members, sets.select("doc_id", "shingles"), link, screen)
    release(members, sets)
    found = first.join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "name_a", "name_b", F.coalesce("component", "first_id").alias("component_id")
    )
    return chosen.join(found, ["name_a", "name_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Likeness = Likeness()
) -> DataFrame:
    """`docs` with one document of each component, that with the smallest id; all columns stay as they are."""
    dropped = near_duplicates(docs, id_col, text_col, like).where("component_id != doc_id").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped.distinct(), id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
