"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, labels and conversations here are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytrace.llm import (
    bpe, buckets, chat, exact_dedup, jaccard_join, packing, pitman_yor, quality_model, quality_rules, rans, subwords, toxicity,
)
from skytrace.llm.stored import stored
from skytrace.llm.token_files import read_token_files, write_token_files
from skytrace.session import fresh_folder, shared_root

WORDS = "the of and river stone light green morning over under seven letters walk open door quiet".split()


def words(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG = words(1, 300)
TEXTS = [
    None, "", "  \n ", "a b", "ab ", "A B", LONG, LONG.replace(" ", "  "), LONG + " end", words(2, 300),
    "same words again and again " * 40, words(3, 30_000), "x", "L\u00e9gende \U0001f600 #tag",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with extra columns whose names the operators also use inside."""
    rows = [(k, text, "host" if k % 3 else None, 1, 2) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, kept int")


def test_exact_duplicates(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    squeezed = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    for k, own in enumerate(squeezed):
        group = [j for j, other in enumerate(squeezed) if other == own]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert got[k] == (keep, len(group), keep == k)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(squeezed))


def test_quality_rules(docs):
    for r in quality_rules.judged_documents(docs).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        first, covered = {}, set()
        for k, window in enumerate(windows):
            if window in first:
                covered.update(range(k, k + 5), range(first[window], first[window] + 5))
            first.setdefault(window, k)
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert r.base_failed == (len(own) < 10 or 100 * len(covered) > 20 * len(own))
        assert not (r.base_failed and r.kept)


def edited_copies(n: int) -> list[str]:
    """Texts in families: each is an earlier one with a few words changed, so overlaps spread around the limit."""
    rng = np.random.default_rng(7)
    texts = [words(100 + k, 40 + 5 * k).split() for k in range(8)]
    while len(texts) < n:
        own = list(texts[rng.integers(len(texts))])
        for at in rng.integers(0, len(own), rng.integers(0, 4)):
            own[at] = f"w{rng.integers(1000)}"
        texts.append(own)
    return [" ".join(own) for own in texts]


def test_used_up_intermediates_leave_the_disk(spark, docs):
    def shuffles():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {b for b in blocks.mkString(" ").split() if b.startswith("shuffle_")}

    def tables():
        return set(glob.glob(os.path.join(shared_root(spark), "*", "*", "_SUCCESS")))

    files = shuffles()
    stored(docs.repartition("source"), "test")
    assert shuffles() <= files
    folders = tables()
    found = jaccard_join.near_duplicates(docs)
    kept = {path.split(os.sep)[-3] for path in tables() - folders}
    assert kept <= {"jaccard-named", "jaccard-sets", "buckets-labels", "components-edges"}
    assert found.count() == docs.count()


def test_shared_buckets_are_found_in_one_shuffle(spark):
    members = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 9), (3, 9)], "doc_id long, bucket long")
    shared = buckets.shared_only(members)
    assert sorted(map(tuple, shared.collect())) == [(1, 7), (2, 7)]
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


@pytest.mark.parametrize("size, percent", [(5, 80), (4, 85)])
def test_near_duplicates(spark, docs, size, percent):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()

    copies = edited_copies(150)
    sets = [shingles(t) for t in TEXTS + copies]
    links = [
        (a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    label = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    more = spark.createDataFrame([(len(TEXTS) + k, t) for k, t in enumerate(copies)], "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs.select("doc_id", "text").union(more), like=jaccard_join.Likeness(size, percent))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {k: (len(s), label[k]) for k, s in enumerate(sets)}
    assert 8 < len(set(label[len(TEXTS) :])) < 150


def test_signatures_pass_every_linked_set():
    rng = np.random.default_rng(11)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (1, 2, 7, 60, 64, 300, 5000, 40_000)]
    for own in sets[:8]:  # copies that lack some of the members, on both sides of the limit
        sets += [own[rng.random(len(own)) < share] for share in (0.95, 0.86, 0.8, 0.4)]
    sets = [s for s in sets if len(s)]
    linked = {
        k for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) for k in (a, b)
        if 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))
    }
    sizes = np.array([len(s) for s in sets])
    signatures = [jaccard_join.signature(s) for s in sets]
    passed = jaccard_join.with_possible_partner(np.arange(len(sets)), signatures, sizes, 80)
    assert linked <= set(np.flatnonzero(passed)) and not passed.all()
    assert not jaccard_join.with_possible_partner(np.zeros(len(sets), int), signatures, sizes, 80).any()


def test_packing_is_gapless_and_tight(spark):
    lengths = np.random.default_rng(5).integers(1, 2049, 3000)
    rows = spark.createDataFrame([(k, 0, 0, int(n), k) for k, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    placed = packing.pack_sequences(rows, group_items=400).toPandas()
    assert len(placed) == 3000
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    at_once = len(packing.best_fit(lengths, 2048)[2])  # all items in one group
    assert placed.sequence_id.nunique() <= 1.02 * at_once


def test_bpe_and_token_files(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = bpe.parse_ranks(lines)
    library = subwords.TextEncoder(os.path.join(folder, "byte_bpe_50k.json")).tokenizer
    for r in bpe.bpe_round_trip(docs, ranks, subwords.CASED).collect():
        text = TEXTS[r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    path = os.path.join(folder, "word_bpe_49k.json")
    out = fresh_folder(spark, "test-token-files")
    write_token_files(docs.orderBy(F.desc("doc_id")), path, 2, out)
    start, encode = 0, subwords.TextEncoder(path)
    for r in read_token_files(spark, out).orderBy("doc_id").collect():  # the folder is all that a reader needs
        ids = [*encode.tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        n = len(ids)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, n, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += n


def test_bpe_states_do_not_depend_on_the_tokens_before():
    ranks = {bytes([b]): b for b in b"abcd"} | {b"ab": 256, b"cd": 257, b"abcd": 258, b"ba": 259}
    codec = bpe.MergeTransducer(ranks)
    for piece in (b"dabcab", b"ababababcd", b"cdcdbabad", b"aaaaaaaaab"):
        assert [*map(ranks.get, codec.merged(piece))] == codec.encode(piece)
    known = len(codec.readings)
    codec.encode(b"ababababcd" * 50)  # a longer piece of the same neighbours needs few more
    assert len(codec.readings) <= known + 10


def test_rans_frames():
    ids = np.random.default_rng(3).zipf(1.3, 70_000) % 5000
    table = rans.FrequencyTable(np.bincount(ids, minlength=5000))
    for part in (ids, ids[:1], ids[:0], ids[:65]):
        assert (rans.decode_frame(rans.encode_frame(part, table), table) == part).all()
    frame = bytearray(rans.encode_frame(ids, table))
    frame[-1] ^= 1
    with pytest.raises(ValueError):
        rans.decode_frame(bytes(frame), table)


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 0, None, "user", "hi <|end|>", 0.0), (1, 1, 0, "assistant", "a", 1.0), (1, 2, 0, "assistant", "<\\|b", 3.0),
            (1, 3, 1, "user", "c", 1.0), (1, 4, 2, "user", None, None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    made = chat.format_conversations(chat.best_branches(messages))
    row = made.select(chat.parsed_turns(F.col("formatted")).alias("t"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).first()
    assert [tuple(t) for t in row.t] == [("user", "hi <|end|>"), ("assistant", "<\\|b"), ("user", "")]
    assert row.learnt == "<\\|b"
    both = chat.format_conversations(chat.best_branches(messages, most=None)).select("branch", chat.parsed_turns(F.col("formatted")).alias("t"))
    assert {r.branch: [t.text for t in r.t] for r in both.collect()} == {1: ["hi <|end|>", "<\\|b", ""], 2: ["hi <|end|>", "a", "c"]}


def test_language_model(docs):
    rows = {r.doc_id: r for r in pitman_yor.text_log_probabilities(docs, F.col("doc_id") != 9).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[0].n_tokens == rows[1].n_tokens == 1
    assert rows[9].score > rows[9].base_score  # held out, of the same words


def test_language_model_tells_each_preceding_word_apart(spark):
    # 300 made-up pairs: each first word is always followed by its own second word.
    rows = [(i, f"a{i % 300} b{i % 300}") for i in range(3000)] + [(3000, "a1 b1"), (3001, "a1 b2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in pitman_yor.text_log_probabilities(docs, F.col("doc_id") < 3000).where("doc_id >= 3000").collect()}
    assert scores[3000] > -2.8  # one of 300 first words; what follows is all but certain
    assert scores[3000] - scores[3001] > 2


def test_language_model_counts(docs):
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for k, text in enumerate(TEXTS)}
    counts = Counter(token for k, own in tokens.items() if k % 3 for token in own)
    total, kinds = sum(counts.values()), len(counts)
    for r in pitman_yor.text_log_probabilities(docs, F.col("doc_id") % 3 != 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own))


def test_language_model_keeps_pairs_that_repeat_or_are_asked_for(docs):
    rows = docs.select("doc_id", "text", (F.col("doc_id") % 3 != 0).alias("trained"))
    got = pitman_yor.count_pairs(rows, 3).where("word is not null").select("n").collect()
    learnt, others = Counter(), set()
    for k, text in enumerate(TEXTS):
        own = [None, *re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
        learnt.update(zip(own, own[1:])) if k % 3 else others.update(zip(own, own[1:]))
    assert sorted(r.n for r in got) == sorted(n for pair, n in learnt.items() if n > 1 or pair in others)


def test_language_model_leaves_only_scores_on_disk(spark):
    # Made-up texts of words that hardly repeat, so that nearly every pair of words is a new one.
    numbers = np.random.default_rng(5).integers(0, 1 << 40, (400, 200))
    docs = spark.createDataFrame([(k, " ".join(map(str, row))) for k, row in enumerate(numbers.tolist())], "doc_id long, text string")
    files = lambda: set(glob.glob(f"{shared_root(spark)}/language-model-*/*/*.parquet"))
    before = files()
    assert pitman_yor.text_log_probabilities(docs, F.col("doc_id") % 7 != 2).count() == 400
    assert sum(map(os.path.getsize, files() - before)) < numbers.size  # less than a byte for each word


def test_classifiers_on_held_out_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    odd = F.col("doc_id") % 2 == 1
    weights = quality_model.fit_quality_model(docs, labels, odd)
    scores = quality_model.quality_scores(docs, weights)
    assert quality_model.keep_good_texts(docs, weights).count() == scores.where("score >= 0.5").count()
    model = toxicity.fit_toxicity_model(docs, labels, odd)
    for scores, label, least in ((quality_model.quality_scores(docs, weights), "quality", 0.95), (toxicity.toxicity_scores(docs, model), "toxic", 0.88)):
        right = (F.col("score") >= 0.5) == (F.col(label) == 1)
        assert scores.join(labels, "doc_id").where(~odd).agg(F.avg(right.cast("int"))).first()[0] >= least


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert quality_rules.judged_documents(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert packing.pack_sequences(packing.token_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))).count() == 0
    assert pitman_yor.text_log_probabilities(none, F.lit(True)).count() == 0
    assert len(quality_model.text_scores(pa.array([], pa.string()), np.zeros(quality_model.SLOTS + 1))) == 0
