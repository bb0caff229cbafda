"""Periodic runs: stretches in which a text repeats the same few words over and over.

Works on an enhanced suffix array of the words: suffixes in order, their places in
that order, and the number of words that neighbours in the order have in common.
Suffixes that begin with the same d words are an interval of the order. Two of them
that lie exactly d words apart in the text are a square, the same d words twice. A
square that doesn't go on to the right is looked for from the suffixes of every
part of the interval but its largest, so all intervals together take O(n log n)
steps. Turning such a square to the left as far as the words allow gives the run.

Suffixes are ordered by doubling: the order by 2**k words follows from that by
2**(k - 1). The orders on the way are kept, since they also tell in a few steps
how far two places agree. Many texts are handled at once, each with words of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.words import Tokens, mixed, tokens
from skytrace.llm.workers import map_batches


def doubled_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of each place by the 2**k words from there, equal for equal words.

    Ends with the first k by which all places differ. A word from beyond the end is smaller than any other.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    alone = new & np.append(new[1:], True)
    levels, live, step = [rank], order[~alone], 1
    while len(live):
        after = np.where(live + step < n, rank[np.minimum(live + step, n - 1)] + 1, 0)
        key = rank[live] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        group, at = rank[live], np.arange(len(live))
        new_group, new = np.ones(len(live), bool), np.ones(len(live), bool)
        new_group[1:], new[1:] = group[1:] != group[:-1], key[1:] != key[:-1]
        first_of = np.maximum.accumulate(np.where(new_group, at, 0))
        rank = rank.copy()
        rank[live] = group + np.maximum.accumulate(np.where(new, at, 0)) - first_of
        levels.append(rank)
        live, step = live[~(new & np.append(new[1:], True))], 2 * step
    return levels


def words_in_common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, left: bool = False) -> np.ndarray:
    """How many words agree from places a and b on, or before them if `left`; a != b."""
    n, common = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        x, y = (a - common - 2**k, b - common - 2**k) if left else (a + common, b + common)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        common += np.where(inside & (levels[k][x] == levels[k][y]), 2**k, 0)
    return common


def _intervals(common: np.ndarray, at: np.ndarray, widest: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffix of the interval around each neighbourhood in `at`, at most `widest` wide.

    common[q] belongs to suffixes q - 1 and q; an interval goes as far as it is no smaller than at its own place.
    """
    least = [np.concatenate([common, np.zeros(1, np.int64)])]
    while 2 ** len(least) <= widest:
        span = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1], np.append(least[-1][span:], np.zeros(span, np.int64))))
    depth, first, last = common[at], at - 1, at.copy()
    for k in range(len(least) - 1, -1, -1):
        start = first - 2**k + 1
        first = np.where((start > 0) & (least[k][np.maximum(start, 0)] >= depth), first - 2**k, first)
        last = np.where(least[k][np.minimum(last + 1, len(common))] >= depth, last + 2**k, last)
    return first, last


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(start, d) of all squares of twice d words after which the word d places on differs."""
    words, place = levels[0], levels[-1]  # the last ranks are the places in the order
    n = len(words)
    suffixes = np.empty(n, np.int64)
    suffixes[place] = np.arange(n)
    common = np.zeros(n, np.int64)
    alike = 1 + np.flatnonzero(words[suffixes[1:]] == words[suffixes[:-1]])
    if not len(alike):
        return alike, alike
    common[alike] = words_in_common(levels, suffixes[alike - 1], suffixes[alike])
    widest = int(np.bincount(words).max())
    first, last = _intervals(common, alike, widest)
    # Neighbourhoods of one interval in order: they part it into its children.
    order = np.lexsort((alike, common[alike], first))
    at, first, last, depth = alike[order], first[order], last[order], common[alike[order]]
    opens = np.ones(len(at), bool)
    opens[1:] = (first[1:] != first[:-1]) | (depth[1:] != depth[:-1])
    closes = np.append(opens[1:], True)
    heads = np.flatnonzero(opens)
    # Children: one before each neighbourhood, one after the last of an interval.
    begin = np.concatenate([np.where(opens, first, np.append(0, at[:-1])), at[closes]])
    end = np.concatenate([at, last[closes] + 1])
    parent = np.concatenate([np.cumsum(opens) - 1, np.arange(len(heads))])
    order = np.lexsort((end - begin, parent))
    largest = np.append(parent[order][1:] != parent[order][:-1], True)
    small = order[~largest]
    size = end[small] - begin[small]
    row = np.repeat(heads[parent[small]], size)
    suffix = suffixes[np.repeat(begin[small] - np.cumsum(size) + size, size) + np.arange(size.sum())]
    starts, depths = [], []
    for square in (suffix, suffix - depth[row]):  # the suffix is the first or the second half
        d = depth[row]
        a, b = square + d, square + 2 * d
        real = np.flatnonzero((square >= 0) & (a < n))
        a, b, d, r, other = a[real], b[real], d[real], row[real], square[real]
        other = np.where(other == suffix[real], a, other)  # the half that is not the suffix
        real = (place[other] >= first[r]) & (place[other] <= last[r])
        a, b, d = a[real], b[real], d[real]
        real = (b == n) | (words[a] != words[np.minimum(b, n - 1)])
        starts.append(a[real] - d[real])
        depths.append(d[real])
    found = np.unique(np.stack([np.concatenate(starts), np.concatenate(depths)], axis=1), axis=0)
    return found[:, 0], found[:, 1]


def periodic_runs(words: np.ndarray, least_periods: int = 2, least_words: int = 2) -> np.ndarray:
    """(start, length, period) of every run, by start and then period.

    A run is a longest stretch in which words `period` apart are equal, for the
    smallest such period, of at least `least_periods` (2 or more) periods and `least_words` words.
    """
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    levels = doubled_ranks(words)
    start, period = branching_squares(levels)
    end = start + 2 * period
    start = start - words_in_common(levels, start, start + period, left=True)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)  # one stretch also has the multiples of its period
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep = smallest & (end - start >= np.maximum(least_words, least_periods * period))
    runs = np.stack([start, end - start, period], axis=1)[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(t: Tokens, kept: np.ndarray) -> pa.Array:
    """The kept tokens of each text, joined by one space."""
    text = np.repeat(np.arange(len(t.first) - 1), t.counts())[kept]
    start, size = t.starts[kept], (t.ends - t.starts)[kept] + 1
    if len(text):
        size[np.append(text[1:] != text[:-1], True)] -= 1  # no space after the last one
    ends = np.cumsum(size)
    data = np.append(t.data, np.uint8(0))[np.repeat(start - ends + size, size) + np.arange(size.sum())]
    spaced = size > (t.ends - t.starts)[kept]
    data[ends[spaced] - 1] = ord(" ")
    sizes = np.bincount(text, size, len(t.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def text_runs(
    docs: DataFrame, least_periods: int = 4, least_words: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: doc_id, n_words, its runs (start, length, period) and `collapsed`.

    `collapsed` is the text without repetition: of each run only the first
    period stays, and the words that are left are joined by one space. Words are
    separated by ASCII white space. Null and empty texts have no runs and an
    empty `collapsed`. Repeated rows are handled one by one, and columns besides
    the two named are not read. A text of n words takes some 200 n bytes.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in tokens(batch.column("text")):
                # Words of different texts differ, so no run goes from one text into the next.
                text = np.repeat(np.arange(len(t.first) - 1, dtype=np.uint64), t.counts())
                runs = periodic_runs(mixed(t.hashes() + mixed(text + np.uint64(1))), least_periods, least_words)
                covered = np.zeros(len(t.starts) + 1, np.int64)
                np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
                np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
                first = t.first[np.searchsorted(t.first, runs[:, 0], "right") - 1]
                fields = [runs[:, 0] - first, runs[:, 1], runs[:, 2]]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(runs[:, 0], t.first).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"]),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[t.rows.start : t.rows.stop], pa.array(t.counts()), lists,
                     _kept_text(t, np.cumsum(covered[:-1]) == 0)],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return map_batches(rows, find, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """What `text_runs` found, as one line per document: the number of runs, the one
    with the most repetitions (of equal ones the first, then that with the
    smallest period), and digests of all runs and of the collapsed text.

    A document without runs has a null start, length, period and exponent_milli.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run
    ).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
