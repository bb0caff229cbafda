"""Document quality as a linear model over hashed word n-grams.

A text is a sparse vector: one slot per hashed token and per hashed pair of
neighbours, weighted by the share of the text it makes up. Marks are tokens of
their own, and a word that repeats the one before it counts as the token
"again", so that stuttering looks alike whatever the word. The weights are
learnt by follow-the-regularised-leader updates, which keep those of
uninformative slots at zero; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.labelled import training_sample
from skytrace.llm.words import LETTERS_DIGITS_MARKS, Tokens, mixed, tokens
from skytrace.llm.workers import map_batches
from skytrace.session import importable

SLOTS = 1 << 18
#: Labelled documents to fit on at most; more do not change the result noticeably.
MAX_TRAINING_ROWS = 8_000
#: Spreads token shares over a range that the updates learn quickly.
SCALE = 20.0
_AGAIN = np.uint64(0xA6A1)


def ngram_slots(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the tokens, then of the pairs that end at each token, text by text.

    The first token of a text pairs with the text's beginning. Both arrays
    align with the tokens.
    """
    own = t.hashes()
    begins = np.zeros(len(own) + 1, bool)
    begins[t.first] = True
    begins = begins[:-1]
    before = np.zeros_like(own)
    before[1:] = own[:-1]
    before[begins] = 0
    own = np.where(own == before, _AGAIN, own)
    # Pair with what the token before has become, so runs of repeats share a pair.
    before[1:] = own[:-1]
    before[begins] = 0
    pairs = mixed(before * np.uint64(3) + own)
    return (mixed(own) % np.uint64(SLOTS)).astype(np.int32), (pairs % np.uint64(SLOTS)).astype(np.int32)


class FollowTheLeader:
    """Logistic regression on sparse rows by FTRL-proximal updates."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(SLOTS + 1)  # the last slot is the bias
        self.n = np.zeros(SLOTS + 1)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        w = self.weights(slots)
        p = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30)))
        g = (p - label) * importance * values
        step = (np.sqrt(self.n[slots] + g * g) - np.sqrt(self.n[slots])) / self.alpha
        self.z[slots] += g - step * w
        self.n[slots] += g * g


def _values(counts: np.ndarray, total: int) -> np.ndarray:
    """Weight of slots that occur `counts` times among `total`."""
    return SCALE * counts / max(1, total)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, label, slots, vals) of each labelled text; the last slot is the bias."""
    for batch in batches:
        ids, labels = batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()
        for t in tokens(batch.column("text"), LETTERS_DIGITS_MARKS):
            single, pairs = ngram_slots(t)
            for k, row in enumerate(range(t.rows.start, t.rows.stop)):
                own = slice(t.first[k], t.first[k + 1])
                slots, counts = np.unique(np.concatenate([single[own], pairs[own]]), return_counts=True)
                values = np.append(_values(counts, counts.sum()), 1.0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[row]], pa.int64()), "label": pa.array([labels[row]], pa.int32()),
                    "slots": [np.append(slots, SLOTS).astype("<i4").tobytes()], "vals": [values.astype("<f4").tobytes()],
                })


def _learn(batches: Iterator[pa.RecordBatch], epochs: int) -> np.ndarray:
    rows = []
    for batch in batches:
        order = mixed(np.array(batch.column("doc_id").to_pylist(), np.int64).view(np.uint64)).tolist()
        rows += zip(order, *(batch.column(c).to_pylist() for c in ("label", "slots", "vals")))
    rows.sort()
    model = FollowTheLeader()
    ones = sum(row[1] for row in rows)
    importance = [len(rows) / (2 * max(1, n)) for n in (len(rows) - ones, ones)]
    for _ in range(epochs):
        for _, label, slots, values in rows:
            model.learn(np.frombuffer(slots, "<i4"), np.frombuffer(values, "<f4").astype(float), label, importance[label])
    return model.weights()


def fit(sample: DataFrame, epochs: int = 4) -> np.ndarray:
    """Weights learnt from a bounded sample of (doc_id, text, label).

    Texts are hashed where they lie; one task then makes all updates, in an
    order that the ids fix. Without any rows all weights are zero and every
    text scores 0.5.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"weights": [_learn(batches, epochs).astype("<f4").tobytes()]})

    rows = map_batches(sample, _features, "doc_id long, label int, slots binary, vals binary")
    return np.frombuffer(map_batches(rows.repartition(1), learn, "weights binary").first()["weights"], "<f4")


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is of good quality."""
    out = np.empty(len(texts))
    for t in tokens(texts, LETTERS_DIGITS_MARKS):
        single, pairs = ngram_slots(t)
        sums = np.zeros(len(single) + 1)
        np.cumsum(weights[single].astype(float) + weights[pairs], out=sums[1:])
        dots = _values(sums[t.first[1:]] - sums[t.first[:-1]], 1) / np.maximum(1, 2 * t.counts())
        out[t.rows] = 1 / (1 + np.exp(-np.clip(dots + weights[SLOTS], -30, 30)))
    return out


def quality_scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row.

    Null and empty texts have no tokens and get the score of the bias alone.
    Repeated rows and rows without an id are scored like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(np.asarray(weights, "<f4"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text_scores(batch.column(1), model.value))], ["doc_id", "score"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good_texts(docs: DataFrame, weights: np.ndarray, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """`docs` without the rows that score below `least`; all columns stay as they are.

    Each row is judged where it lies, by its text alone, so nothing is shuffled.
    """
    model = docs.sparkSession.sparkContext.broadcast(np.asarray(weights, "<f4"))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(text_scores(texts, model.value))

    return importable(docs).where(score(F.col(text_col)) >= least)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS
) -> np.ndarray:
    """Weights learnt from the labelled documents that `usable`, a condition on doc_id, allows."""
    return fit(training_sample(docs, labels, label, usable, max_rows))
