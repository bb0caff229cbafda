"""Log-probabilities of texts under a hierarchical Pitman-Yor language model.

A word is drawn in the restaurant of its context, the word before it. All of these share the restaurant of single words as their parent, and that
one falls back on an even choice among the known words and one unknown word.
Each sweep of the Gibbs sampler seats the customers of every dish anew, given
what the parent says about it; predictions average the sweeps.

Most pairs of words occur once, and such a pair has one table in any seating.
So only repeated pairs are kept, with those single ones that a text outside the
training set asks for; what the others add follows from the words' counts.
Tasks send their pairs as packed columns, cut by key into buckets. Texts are
scored in passes over shares of the corpus, so that only one share's questions
and answers are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.stored import release, stored
from skytrace.llm.words import Tokens, mixed, tokens
from skytrace.llm.workers import importable, map_batches, map_groups

_END, _START = np.uint64(0xE17D << 40), np.uint64(0x57A7 << 40)

#: Discounts of the context restaurants and of their parent.
DISCOUNT, PARENT_DISCOUNT = 0.6, 0.2
#: Strength of a context restaurant, and of the parent for each known word.
STRENGTH, PARENT_STRENGTH = 1.0, 0.6
SWEEPS, BURN_IN = 4, 1

#: Tokens whose pairs a task adds up before it sends them.
CHUNK_TOKENS = 1_000_000
#: Bytes of text for each bucket of keys.
BUCKET_BYTES = 6_000_000
#: The pairs of one context are spread over so many buckets.
SPREAD = 16
BUCKET_KEYS = 400_000
PASSES = 4


def token_keys(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every token's word, and the number of tokens of each text, which ends with one end token."""
    counts = t.counts() + 1
    words = np.full(counts.sum(), _END, np.uint64)
    words[np.arange(len(t.starts)) + np.repeat(np.arange(len(counts)), t.counts())] = t.hashes()
    return words, counts


def preceding(tokens: np.ndarray) -> np.ndarray:
    """What comes before each token of whole texts: for the first of a text, the end of another."""
    return np.roll(tokens, 1)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before) ^ words


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts `keys`, and where in it each different key begins."""
    order = np.argsort(keys)
    own = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])[: len(own)])


@dataclass
class Chunk:
    """Consecutive texts: their ids, whether they are learnt from, their tokens' keys and numbers of tokens."""

    ids: pa.Array
    trained: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    held, size = [], 0

    def chunk() -> Chunk:
        ids, *columns = zip(*held)
        return Chunk(pa.concat_arrays(ids), *map(np.concatenate, columns))

    for batch in batches:
        ids, trained = batch.column("doc_id"), batch.column("trained").to_numpy(zero_copy_only=False)
        for t in tokens(batch.column("text"), lower=True):
            held.append((ids[t.rows], trained[t.rows], *token_keys(t)))
            size += len(held[-1][2])
            if size >= CHUNK_TOKENS:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()


def _packed(at: np.ndarray, buckets: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row for each bucket with the bytes of its part of every column. `at` has their buckets, in ascending order."""
    ends = np.searchsorted(at, np.arange(buckets + 1))
    return {"bucket": pa.array(np.arange(buckets, dtype=np.int32))} | {
        name: pa.Array.from_buffers(
            pa.large_binary(), buckets, [None, pa.py_buffer(ends * column.itemsize), pa.py_buffer(np.ascontiguousarray(column))]
        ).cast(pa.binary())
        for name, column in columns.items()
    }


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows of a packed column, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _key_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key. It rises with the key."""
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _by_key(buckets: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """The columns sorted by the first of them, which has keys, and packed by its buckets."""
    keys = next(iter(columns.values()))
    order = np.argsort(keys)
    return _packed(_key_buckets(keys[order], buckets), buckets, **{name: column[order] for name, column in columns.items()})


def count_pairs(rows: DataFrame, buckets: int) -> DataFrame:
    """(before, word, n, kinds): how often a pair of words occurs in trained texts, for pairs
    found there twice, or once and in another text too. Rows without a word have how many words,
    and how many different ones, follow `before`; these are still to be added up."""
    groups = -(-buckets // SPREAD)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in _chunks(batches):
            before = preceding(c.words)
            order, first = _groups(pair_keys(before, c.words))
            trained = np.repeat(c.trained, c.counts)[order]
            n = np.add.reduceat(trained, first, dtype=np.uint32)
            asked = np.logical_or.reduceat(~trained, first)
            before, words = before[order[first]], c.words[order[first]]
            # Within its bucket a context's pairs are side by side, which compresses well.
            bucket = _key_buckets(mixed(before), groups) * np.uint64(SPREAD) + words % np.uint64(SPREAD)
            order = np.argsort(bucket << np.uint64(40) | before >> np.uint64(24))
            yield pa.RecordBatch.from_pydict(_packed(
                bucket[order], groups * SPREAD, before=before[order], word=words[order], seen=(2 * n + asked).astype(np.uint32)[order]
            ))

    def add(table: pa.Table) -> pa.Table:
        before, words = (_unpacked(table.column(c), np.uint64) for c in ("before", "word"))
        seen = _unpacked(table.column("seen"), np.uint32)
        order, first = _groups(pair_keys(before, words))
        seen = seen[order]
        n = np.add.reduceat(seen >> 1, first, dtype=np.int64)
        asked = np.bitwise_or.reduceat(seen & 1, first)
        before, words = before[order[first]], words[order[first]]
        kept, learnt = n + asked > 1, n > 0
        pairs = before[kept], words[kept], n[kept]
        before, n = before[learnt], n[learnt]
        order, first = _groups(before)
        sums = np.add.reduceat(n[order], first) if len(first) else n
        kinds = np.diff(np.append(first, len(order)))
        none = len(pairs[0])
        return pa.table({
            "before": np.concatenate([pairs[0], before[order[first]]]).view(np.int64),
            "word": pa.concat_arrays([pa.array(pairs[1].view(np.int64)), pa.nulls(len(first), pa.int64())]),
            "n": np.concatenate([pairs[2], sums]), "kinds": np.concatenate([np.zeros(none, np.int64), kinds]),
        })

    dealt = map_batches(rows, count, "bucket int, before binary, word binary, seen binary")
    return map_groups(dealt, ["bucket"], add, "before long, word long, n long, kinds long")


def seated(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken when `customers` of each dish sit down one after another.

    `weight` is the chance of a new table, before normalising: the parent's
    probability of the dish times the restaurant's pull towards new tables.
    Large parties are seated in batches of an eighth of those already there.
    """
    tables = np.minimum(customers, 1).astype(float)
    sitting = tables.copy()
    active = np.flatnonzero(customers > 1)
    while len(active):
        batch = np.minimum(np.maximum(1, sitting[active] // 8), customers[active] - sitting[active]).astype(np.int64)
        pull = weight[active]
        new = pull / (pull + np.maximum(sitting[active] - discount * tables[active], 1e-9))
        tables[active] += rng.binomial(batch, new)
        sitting[active] += batch
        active = active[sitting[active] < customers[active]]
    return tables


@dataclass
class Totals:
    """Sums over the corpus; their size does not depend on it."""

    tokens: int
    words: int
    sent: float  # customers of the parent restaurant
    top: float = 0.0  # and their tables


def _seat(pairs: DataFrame, words: DataFrame, totals: Totals, buckets: int) -> DataFrame:
    """What was learnt, packed by bucket of keys.

    The values of a word are to be added up: its count `n`, its customers in the parent
    restaurant less the discount for their tables (`parent`), and by how many its tables
    as a context are fewer than its customers (`shared`). A pair has its customers less
    the discount for their tables (`own`). `sent` and `top` are the parent restaurant's
    customers and tables.
    """
    parent_strength = PARENT_STRENGTH * totals.words

    def seat(table: pa.Table) -> pa.Table:
        # The order in which pairs draw their random numbers; a word's own row is its last.
        before = table.column("before").fill_null(0).to_numpy().view(np.uint64)
        drawn = mixed(np.where(before == _END, _START, before)).view(np.int64)
        table = table.take(np.lexsort((drawn, table.column("before").is_null().to_numpy(), table.column("word").to_numpy())))
        keys = table.column("word").to_numpy()
        paired = table.column("before").is_valid().to_numpy()
        last = np.flatnonzero(~paired)
        words, total = keys[last].view(np.uint64), table.column("n").to_numpy()[last]
        at = (np.cumsum(~paired) - ~paired)[paired]
        before, n, pull = (table.column(c).filter(pa.array(paired)).to_numpy() for c in ("before", "n", "pull"))
        before = before.view(np.uint64)
        rng = np.random.default_rng(abs(int(keys[0])))
        by_word = lambda values: np.bincount(at, values, len(words))
        single = total - by_word(n)  # each of them alone at its table
        parent = total / totals.tokens
        sums = [np.zeros(len(n)), np.zeros(len(words)), np.zeros(len(words))]
        for sweep in range(SWEEPS):
            own = seated(n, pull * parent[at], DISCOUNT, rng)
            sent = single + by_word(own)
            top = seated(sent, np.full(len(words), (parent_strength + PARENT_DISCOUNT * totals.words) / (totals.words + 1)), PARENT_DISCOUNT, rng)
            parent = (sent - PARENT_DISCOUNT * top + parent_strength / (totals.words + 1)) / (parent_strength + totals.sent)
            if sweep >= BURN_IN:
                for held, new in zip(sums, (own, sent, top)):
                    held += new / (SWEEPS - BURN_IN)
        sent, top = sums[1:]
        own = sums[0].astype(np.float32).astype(float)  # averages in single precision, as scores have always used them
        order, first = _groups(before)
        shared = np.add.reduceat((n - own)[order], first) if len(first) else own
        none = np.zeros(len(first))
        learnt = {
            "word": np.concatenate([words, before[order[first]]]), "n": np.concatenate([total.astype(float), none]),
            "parent": np.concatenate([sent - PARENT_DISCOUNT * top, none]), "shared": np.concatenate([np.zeros(len(words)), shared]),
        }
        pairs = {"pair": pair_keys(before, words[at]), "own": n - DISCOUNT * own}
        rest = np.zeros(buckets - 1)
        return pa.table(
            _by_key(buckets, **learnt) | _by_key(buckets, **pairs) | {"sent": np.append(sent.sum(), rest), "top": np.append(top.sum(), rest)}
        )

    pull = STRENGTH + DISCOUNT * F.col("kinds")  # each context has a table for each of its words at least
    rows = pairs.drop("kinds").join(words.select("before", "kinds"), "before").select("word", "before", "n", pull.alias("pull"))
    rows = rows.union(words.select("before", F.lit(None).cast("long"), "n", F.lit(0.0)))
    groups = max(1, -(-totals.sent // BUCKET_KEYS))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(groups)).cast("int"))
    return map_groups(dealt, ["bucket"], seat, "bucket int, word binary, n binary, parent binary, shared binary, pair binary, own binary, sent double, top double")


def fit(rows: DataFrame, buckets: int) -> tuple[DataFrame, Totals]:
    """What the trained texts teach, as a stored table by bucket of keys, and the sums that predictions need."""
    counts = stored(count_pairs(rows, buckets), "language-model-counts", "zstd")
    by_word = counts.where("word is null").groupBy("before").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds"))
    words = stored(by_word, "language-model-words", "zstd")
    sums = words.agg(F.sum("n"), F.count("n"), F.sum("kinds")).first()
    totals = Totals(*(n or 0 for n in sums))
    seating = stored(_seat(counts.where("word is not null"), words, totals, buckets), "language-model-seating", "zstd")
    release(counts, words)
    parent = seating.agg(F.sum("sent"), F.sum("top")).first()
    totals.sent, totals.top = (n or 0.0 for n in parent)
    return seating, totals


def _asked(rows: DataFrame, buckets: int) -> DataFrame:
    """For each chunk of texts, one row that describes them, and for each bucket one with the words and pairs to look up.

    A token is given by the places of its word and its pair among the chunk's, in ascending order of keys.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, c in enumerate(_chunks(batches)):
            block = TaskContext.get().partitionId() << 32 | number
            words, word_at = np.unique(c.words, return_inverse=True)
            pairs, pair_at = np.unique(pair_keys(preceding(c.words), c.words), return_inverse=True)
            keys = _packed(_key_buckets(words, buckets), buckets, word=words) | _packed(_key_buckets(pairs, buckets), buckets, pair=pairs)
            texts = {"doc_ids": pa.array([c.ids.to_pylist()], pa.list_(pa.int64()))} | {
                name: pa.array([column.tobytes()]) for name, column in (
                    ("trained", c.trained), ("counts", c.counts), ("word_at", word_at.astype(np.int32)), ("pair_at", pair_at.astype(np.int32))
                )
            }
            yield pa.RecordBatch.from_pydict(
                {"block": np.full(buckets + 1, block)}
                | {name: pa.concat_arrays([column, pa.nulls(1, column.type)]) for name, column in keys.items()}
                | {name: pa.concat_arrays([pa.nulls(buckets, column.type), column]) for name, column in texts.items()}
            )

    return map_batches(rows, ask, (
        "block long, bucket int, word binary, pair binary, doc_ids array<long>, trained binary, counts binary, word_at binary, pair_at binary"
    ))


def _answered(asked: DataFrame, learnt: DataFrame) -> DataFrame:
    """The learnt values of the words and pairs in each row of `asked`, 0 where nothing was learnt."""
    def answer(asked: pa.Table, learnt: pa.Table) -> pa.Table:
        columns = {"block": asked.column("block"), "bucket": asked.column("bucket")}
        for key, names in (("word", ("n", "parent", "shared")), ("pair", ("own",))):
            keys = _unpacked(learnt.column(key), np.uint64) if learnt.num_rows else np.zeros(0, np.uint64)
            order, first = _groups(keys)
            keys = np.append(keys[order[first]], np.uint64(0))  # one more, for keys beyond the last
            wanted = [np.frombuffer(row, np.uint64) for row in asked.column(key).to_pylist()]
            places = [np.searchsorted(keys[:-1], own) for own in wanted]
            known = [keys[at] == own for at, own in zip(places, wanted)]
            for name in names:
                values = np.zeros(len(keys))
                if len(first):
                    values[:-1] = np.add.reduceat(_unpacked(learnt.column(name), np.float64)[order], first)
                columns[name] = pa.array([(values[at] * found).tobytes() for at, found in zip(places, known)], pa.binary())
        return pa.table(columns)

    answers = importable(asked).groupBy("bucket").cogroup(learnt.groupBy("bucket"))
    return answers.applyInArrow(answer, "block long, bucket int, n binary, parent binary, shared binary, own binary")


def _scored(texts: DataFrame, answers: DataFrame, totals: Totals) -> DataFrame:
    parent_strength = PARENT_STRENGTH * totals.words
    even = (parent_strength + PARENT_DISCOUNT * totals.top) / (totals.words + 1)
    scale = parent_strength + totals.sent

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        n, parent, shared, own = (_unpacked(answers.column(name), np.float64) for name in ("n", "parent", "shared", "own"))
        word, pair = (_unpacked(texts.column(name), np.int32) for name in ("word_at", "pair_at"))
        counts, trained = _unpacked(texts.column("counts"), np.int64), _unpacked(texts.column("trained"), bool)
        # A pair of a trained text that was not kept occurs nowhere else.
        own = np.where((own[pair] == 0) & np.repeat(trained, counts), 1 - DISCOUNT, own[pair])
        parent = (parent + even) / scale if scale else np.ones(len(n))
        pull, strength = STRENGTH + DISCOUNT * (n - shared), STRENGTH + n  # of each word as a context
        before = preceding(word)
        model = np.where(n[before] > 0, (own + pull[before] * parent[word]) / strength[before], parent[word])
        base = np.log10((n + 1) / (totals.tokens + totals.words + 1))
        first = np.cumsum(counts) - counts
        return pa.table({
            "doc_id": texts.column("doc_ids").combine_chunks().flatten(), "n_tokens": counts,
            "n_known": np.add.reduceat(n[word] > 0, first, dtype=np.int64), "train_tokens": np.full(len(counts), totals.tokens),
            "base_score": np.add.reduceat(base[word], first), "score": np.add.reduceat(np.log10(model), first),
        })

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return importable(texts).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def text_log_probabilities(
    docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    The model learns from the rows for which `trained`, a condition on doc_id,
    holds. Scores are log10 probabilities of the whole text with its end;
    `base_score` is that of single words with one added to each count. Null and
    empty texts consist of the end. Every input row gives one output row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("trained", F.coalesce(trained, F.lit(False)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    learnt, totals = fit(rows, buckets)
    scores = []
    for share in range(PASSES):
        own = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(PASSES)) == share)
        asked = stored(_asked(own, buckets), "language-model-questions", "zstd")
        answers = _answered(asked.where("bucket is not null").select("block", "bucket", "word", "pair"), learnt)
        scores.append(stored(_scored(asked.where("bucket is null").drop("bucket", "word", "pair"), answers, totals), "language-model-scores"))
        release(asked)
    release(learnt)
    return reduce(DataFrame.union, scores)
