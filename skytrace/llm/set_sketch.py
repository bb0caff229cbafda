"""Near-duplicate documents by SetSketch registers.

A sketch describes the set of a text's word shingles by a fixed number of small
registers. Each register draws an exponentially distributed number for every
shingle, keeps the smallest, and stores its logarithm, cut to the range of a
byte. Repeated shingles change nothing, and the sketch of a union is the larger
register of each place, so sketches can be merged. Two sets agree in a register
about as often as they have shingles in common.

1. Documents with the same set are one set from here on.
2. Registers are grouped into bands. Sets that agree in a whole band meet. At an
   overlap of 80 %, one pair in a million agrees in none of the 32 bands.
3. How often one register is larger, smaller or equal has a known likelihood for
   each overlap, given the sizes of both sets. Pairs for which the limit is out
   of the question are passed over.
4. All others are compared shingle by shingle, and that alone decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.buckets import merged_labels, shared_only
from skytrace.llm.id_filter import id_bit, id_bits, wanted
from skytrace.llm.jaccard_join import Likeness, shingle_sets
from skytrace.llm.stored import stored
from skytrace.llm.words import mixed, tokens
from skytrace.llm.workers import map_batches

BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring register values, and rate of the exponential draws.
BASE, RATE = 1.1, 20.0
#: A pair is passed over when some overlap below the limit explains its registers e**20 times better than any above.
CERTAINTY = 20.0

_DRAWS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mixed(np.arange(1001, 1001 + BAND_REGISTERS, dtype=np.uint64)) | np.uint64(1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set of 64-bit hashes, one row per set; 0 for an empty one."""
    registers = np.zeros((len(sets), REGISTERS), np.uint8)
    filled = np.flatnonzero([len(s) for s in sets])
    if not len(filled):
        return registers
    shingles = np.concatenate([sets[k] for k in filled])
    starts = np.cumsum([0] + [len(sets[k]) for k in filled[:-1]])
    least = np.stack([np.minimum.reduceat(shingles * draw, starts) for draw in _DRAWS], axis=1)
    smallest = -np.log1p(-(least + 0.5) / 2.0**64) / RATE  # the exponential draw grows with the uniform one
    registers[filled] = np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)), 0, 255)
    return registers


def merged_sketch(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def band_hashes(registers: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of each sketch."""
    values = registers.reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64) + np.uint64(1)
    return mixed((values * _PLACES).sum(2) + mixed(np.arange(BANDS, dtype=np.uint64)))


def _log_likelihood(overlap: np.ndarray, larger: np.ndarray, smaller: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each overlap, given how many registers of a set with share `a` of both sizes are larger or smaller."""
    def exceeds(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)

    more, less = exceeds(a - b * overlap), exceeds(b - a * overlap)
    equal = REGISTERS - larger - smaller
    floor = 1e-12
    return (
        larger * np.log(np.maximum(more, floor)) + smaller * np.log(np.maximum(less, floor))
        + equal * np.log(np.maximum(1 - more - less, floor))
    )


def may_link(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sketches may belong to a set that overlaps this one by `percent` or more."""
    most = np.minimum(size / sizes, sizes / size)  # no overlap is above the ratio of the sizes
    limit = percent / 100
    fits = most >= limit - 1e-9
    at = np.flatnonzero(fits)
    if len(at):
        larger, smaller = (one > others[at]).sum(1)[:, None], (one < others[at]).sum(1)[:, None]
        a = (size / (size + sizes[at]))[:, None]
        steps, top = np.linspace(0, 1, 21), most[at][:, None]
        below = _log_likelihood(limit * steps, larger, smaller, a, 1 - a).max(1)
        above = _log_likelihood(limit + (np.maximum(top, limit) - limit) * steps, larger, smaller, a, 1 - a).max(1)
        fits[at] = above >= below - CERTAINTY
    return fits


def linked_components(
    components: np.ndarray, registers: np.ndarray, sets: list[np.ndarray], percent: int
) -> dict[int, int]:
    """For the components that links between the sets merge, the smallest of those they end up with."""
    label, sizes = components.copy(), np.array([len(s) for s in sets])
    for k in range(len(sets) - 1):
        later = k + 1 + np.flatnonzero(label[k + 1 :] != label[k])
        later = later[may_link(registers[k], sizes[k], registers[later], sizes[later], percent)]
        for j in later.tolist():
            if label[j] == label[k]:
                continue
            common = len(np.intersect1d(sets[k], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[k] + sizes[j] - common):
                low, high = sorted((label[j], label[k]))
                label[label == high] = low
    return {a: b for a, b in zip(components.tolist(), label.tolist()) if a != b}


def _sketched(rows: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set and the hashes of its bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in tokens(batch.column("text"), lower=True):
                sets = list(shingle_sets(t, like.words))
                names = np.array(
                    [(s.sum(dtype=np.uint64), mixed(s ^ _DRAWS[0]).sum(dtype=np.uint64)) for s in sets], np.uint64
                ).reshape(-1, 2).view(np.int64)
                bands = band_hashes(sketches(sets)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[t.rows.start : t.rows.stop], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(names[:, 0]), pa.array(names[:, 1]),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))],
                    ["doc_id", "n_shingles", "name_a", "name_b", "bands"],
                )

    return map_batches(rows, sketch, "doc_id long, n_shingles long, name_a long, name_b long, bands array<long>")


def _described(rows: DataFrame, partners: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, registers and shingles of all partners, and of a few other documents."""
    bits = rows.sparkSession.sparkContext.broadcast(id_bits(partners))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(bits.value, batch.column("bit").to_numpy())))
            for t in tokens(batch.column("text"), lower=True):
                sets = list(shingle_sets(t, like.words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[t.rows.start : t.rows.stop], pa.array([own.tobytes() for own in sketches(sets)], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "registers", "shingles"],
                )

    given = rows.where("doc_id is not null").withColumn("bit", id_bit(F.col("doc_id")))
    return map_batches(given, write, "doc_id long, registers binary, shingles binary")


def sketched_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Likeness = Likeness()
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (the smallest id that links lead to) and kept.

    A text with fewer words than a shingle is one shingle. Null and empty texts
    have none and are linked with nothing, not even with each other. Ids should
    be unique whole numbers: rows repeated with their id are each returned, and
    a row without an id has no component and is kept. Columns besides the two
    named are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(_sketched(rows, like), "sketch-sets")
    named = found.where("n_shingles > 0 and doc_id is not null")
    first = stored(named.groupBy("name_a", "name_b").agg(F.min("doc_id").alias("first_id")), "sketch-names")
    sets = named.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    members = stored(shared_only(sets.select("doc_id", F.explode("bands").alias("bucket"))), "sketch-members")
    described = stored(_described(rows, members.select("doc_id").distinct(), like), "sketch-described")

    def link(cell: pa.Table) -> dict[int, int]:
        own = np.frombuffer(b"".join(cell.column("registers").to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell.column("shingles")]
        return linked_components(cell.column("component").to_numpy(), own, sets, like.percent)

    labels = merged_labels(members, described, link).withColumnRenamed("doc_id", "first_id")
    components = first.join(labels, "first_id", "left").select("name_a", "name_b", F.coalesce("component", "first_id").alias("c"))
    component = F.when(F.col("n_shingles") > 0, F.col("c")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", "name_a", "name_b").join(components, ["name_a", "name_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
