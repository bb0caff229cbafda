"""Fill-in-the-middle, periodic runs and sketched near duplicates against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrace.llm import fill_in_middle, set_sketch, word_runs
from skytrace.llm.jaccard_join import Likeness
from skytrace.llm.wavelet import WaveletMatrix

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t ", "x", "one two", "Légende \U0001f600 #tag\nnew line\n\n", "has <S> inside", "a b " * 40 + "end",
    "q " * 7, "k l m " * 5 + "other words " * 6, "la   la la la la la la", "long tail " * 20_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts in many ids, with extra columns whose names the operators also use inside."""
    rows = [(k * len(TEXTS) + j, text, 1, "x", "y") for k in range(12) for j, text in enumerate(TEXTS) if k == 0 or len(text or "") < 999]
    rows += [(3, "x", 1, "x", "y"), (None, "no id", 1, "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, form string, runs string")


def test_wavelet_ranks():
    symbols = np.random.default_rng(1).integers(0, 8, 500).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols, 3), np.arange(501)
    for s in range(8):
        assert (matrix.rank(s, places) == np.concatenate([[0], np.cumsum(symbols == s)])).all()
    odd = (1, 3, 5, 7)
    found = matrix.select(odd, np.arange(200), np.zeros(200, np.int64), np.full(200, 500))
    assert (found == np.flatnonzero(symbols & 1)[:200]).all()


def test_a_cut_at_the_end_of_the_last_text_is_found():
    data, offsets = np.full(127, ord("a"), np.uint8), np.array([0, 100, 127])
    n, cuts, places = fill_in_middle.unit_cuts(data, offsets, np.array([[7, 60], [27, 3]]), fill_in_middle.CHARACTER)
    assert n.tolist() == [100, 27]
    assert cuts.tolist() == [[7, 60], [3, 27]]
    assert places.tolist() == [[7, 60], [103, 127]]


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_fill_in_middle(docs, unit):
    made = fill_in_middle.fill_in_middle(docs, unit=unit)
    rows = made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    text_of = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    starts = {"character": lambda t: list(range(len(t))), "word": lambda t: [m.start() for m in SPLIT.finditer(t)],
              "line": lambda t: [0, *(k + 1 for k, c in enumerate(t[:-1]) if c == "\n")] if t else []}[unit]
    for r in rows:
        text = text_of[r.doc_id]
        units = starts(text)
        assert (r.restored, r.n) == (text, len(units))
        if r.form == "plain":
            assert r.output == text and r.prefix_units is None and r.middle_units is None
            continue
        places = [0, *units[1:], len(text)] if units else [0]
        a, b = places[r.prefix_units], places[r.prefix_units + r.middle_units]
        parts = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        assert r.output == parts[r.form]
    assert all(r.form == "plain" for r in rows if text_of[r.doc_id] in ("", "has <S> inside"))


def brute_runs(words, least_periods, least_words):
    found = {}
    for p in range(1, len(words) // least_periods + 1):
        k = 0
        while k < len(words) - p:
            end = k
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > k and end - k + p >= max(least_words, least_periods * p):
                found.setdefault((k, end - k + p), p)
            k = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = np.random.default_rng(2)
    for _ in range(600):
        words = rng.integers(0, rng.integers(2, 6), rng.integers(0, 50))
        for least in ((2, 2), (4, 6)):
            found = word_runs.periodic_runs(words.astype(np.uint64), *least)
            assert [tuple(r) for r in found.tolist()] == brute_runs(words.tolist(), *least)


def test_runs_of_texts(docs):
    text_of = {r.doc_id: r.text or "" for r in docs.collect()}
    found = word_runs.text_runs(docs)
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = SPLIT.findall(text_of[r.doc_id])
        runs = brute_runs(words, 4, 6) if len(words) < 999 else [(0, len(words), 2)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs
        assert r.n_words == len(words) and r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    digests = {r.doc_id: r for r in word_runs.run_digests(found).collect()}
    best = digests[TEXTS.index("a b " * 40 + "end")]
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (1, 0, 80, 2, 40_000)
    best = digests[TEXTS.index("k l m " * 5 + "other words " * 6)]
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 15, 12, 2, 6000)
    assert digests[0].start is None and digests[0].n_runs == 0


def edited_copies(n):
    """Texts in families: each is an earlier one with a few words changed, so overlaps spread around the limit."""
    rng = np.random.default_rng(7)
    texts = [[f"v{w}" for w in rng.integers(0, 300, 40 + 9 * k)] for k in range(10)]
    while len(texts) < n:
        own = list(texts[rng.integers(len(texts))])
        for at in rng.integers(0, len(own), rng.integers(0, 4)):
            own[at] = f"w{rng.integers(1000)}"
        texts.append(own)
    return [" ".join(own) for own in texts]


@pytest.mark.parametrize("size, percent", [(5, 80), (5, 85)])
def test_sketched_duplicates(spark, docs, size, percent):
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(10_000 + k, t) for k, t in enumerate(edited_copies(300))]
    sets = []
    for _, text in rows:
        own = SPLIT.findall((text or "").lower())
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    label = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if label[a] != label[b] and x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = label[a], label[b]
                label = [new if v == old else v for v in label]
    members = {}
    for (doc_id, _), own in zip(rows, label):
        members.setdefault(own, []).append(doc_id)
    want = sorted((str(d), len(s), None if d is None else min(members[own])) for (d, _), s, own in zip(rows, sets, label))
    # An id that is missing is in no group, so it must not lead one.
    assert all(None not in ids or len(ids) == 1 for ids in members.values())
    found = set_sketch.sketched_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), like=Likeness(size, percent)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert 10 < len({own for own in label[-300:]}) < 290


def test_sketches_estimate_and_merge():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b, c = pool[:2000], pool[100:2000], pool[1000:]  # overlaps of 0.95 and one third
    one, two, three, both = set_sketch.sketches([a, b, c, pool])
    assert (set_sketch.merged_sketch(one, three) == both).all()
    sizes = np.array([len(b), len(c)])
    assert set_sketch.may_link(one, len(a), np.stack([two, three]), sizes, 80).tolist() == [True, False]


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert word_runs.run_digests(word_runs.text_runs(none)).count() == 0
    assert set_sketch.sketched_duplicates(none).count() == 0
