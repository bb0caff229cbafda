"""Toxicity as a small convolutional classifier over hashed word embeddings.

Each word is the sum of the embeddings of itself and of its first letters, so
that inflected and compounded forms share what was learnt. Filters one to three
words wide slide over the whole text and the strongest response of each is
kept; a linear layer turns those into a logit. Everything is trained in numpy.

How strong a response means "toxic" differs by language. A threshold is fitted
per language and subtracted from the logit, so that 0.5 is the boundary in all
of them. The language is guessed from the text's own function words.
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

SLOTS = 1 << 18
DIM = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
STEMS = (4, 6)
PAD = max(WIDTHS) - 1
#: Labelled documents to fit on at most; more do not change the result noticeably.
MAX_TRAINING_ROWS = 10_000

#: Frequent function words that tell the languages apart.
LANGUAGE_WORDS = {
    "de": ("der", "die", "und", "das", "von", "nicht", "mit", "den"),
    "en": ("the", "of", "and", "to", "is", "that", "for", "with"),
    "es": ("el", "los", "y", "con", "una", "del", "por", "su"),
    "fr": ("le", "et", "les", "des", "une", "dans", "du", "qui"),
}
LANGUAGES = sorted(LANGUAGE_WORDS)


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the function words and the language of each."""
    pairs = [(w, k) for k, lang in enumerate(LANGUAGES) for w in LANGUAGE_WORDS[lang]]
    (found,) = tokens(pa.array([" ".join(w for w, _ in pairs)]), LETTERS_DIGITS_MARKS, lower=True)
    hashes = found.hashes()
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in pairs])[order]


def guessed_language(t: Tokens, hashes: np.ndarray, words: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index into LANGUAGES of each text; len(LANGUAGES) without any function word."""
    known, language = words
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    text = np.repeat(np.arange(len(t.first) - 1), t.counts())[hit]
    votes = np.zeros((len(t.first) - 1, len(LANGUAGES) + 1))
    np.add.at(votes, (text, language[at[hit]]), 1)
    votes[:, -1] = 0.5
    return votes.argmax(1)


def word_slots(t: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Embedding slots of each token: the word's own and those of its stems."""
    views = [hashes, *(mixed(t.hashes(letters) + np.uint64(letters)) for letters in STEMS)]
    return np.stack([(h % np.uint64(SLOTS)).astype(np.int32) for h in views], axis=1)


class TextCnn:
    """Embedding, convolutions, max pooling and a linear layer, with Adagrad updates."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = (rng.standard_normal((SLOTS, DIM)) * 0.02).astype(np.float32)
        self.filters = {(k, i): (rng.standard_normal((DIM, FILTERS)) * 0.5).astype(np.float32) for k in WIDTHS for i in range(k)}
        self.shift = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = np.float32(-1.0)
        self.offsets = np.zeros(len(LANGUAGES) + 1, np.float32)

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Filter responses at every position but the last PAD ones."""
        n = len(x) - PAD
        parts = []
        for k in WIDTHS:
            z = x[:n] @ self.filters[k, 0]
            for i in range(1, k):
                z += x[i : i + n] @ self.filters[k, i]
            parts.append(z)
        return np.concatenate(parts, axis=1)

    def logits(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Logit of each text, given the slots of all tokens and the tokens per text."""
        first = np.concatenate([[0], np.cumsum(counts + PAD)])
        x = np.zeros((first[-1] + PAD, DIM), np.float32)
        place = np.arange(len(slots)) + PAD * np.repeat(np.arange(len(counts)), counts)
        x[place] = self.embedding[slots].sum(1)
        pooled = np.maximum.reduceat(self.responses(x), first[:-1], axis=0)
        return np.maximum(pooled + self.shift, 0) @ self.out + self.bias

    def train(self, rows: list[tuple[int, np.ndarray]], epochs: int = 4, rate: float = 0.1) -> None:
        """Adagrad on (label, slots) rows, both classes weighing the same."""
        ones = sum(label for label, _ in rows)
        importance = [len(rows) / (2 * max(1, n)) for n in (len(rows) - ones, ones)]
        seen = {"embedding": np.zeros((SLOTS, DIM), np.float32), "shift": 1e-6, "out": 1e-6, "bias": 1e-6}
        seen |= {key: np.float32(1e-6) for key in self.filters}

        def stepped(key, value, gradient):
            seen[key] = seen[key] + gradient * gradient
            return value - rate * gradient / np.sqrt(seen[key])

        for _ in range(epochs):
            for label, slots in rows:
                x = np.zeros((max(1, len(slots)) + PAD, DIM), np.float32)
                x[: len(slots)] = self.embedding[slots].sum(1)
                z = self.responses(x)
                peak = z.argmax(0)
                pooled = np.maximum(z[peak, np.arange(z.shape[1])] + self.shift, 0)
                p = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30)))
                g = np.float32((p - label) * importance[label])
                if abs(g) < 1e-3:
                    continue
                down = g * self.out * (pooled > 0)
                moved = np.zeros_like(x)
                changed = {}
                for w, k in enumerate(WIDTHS):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    for i in range(k):
                        at = peak[own] + i
                        changed[k, i] = x[at].T * down[own]
                        np.add.at(moved, at, down[own, None] * self.filters[k, i].T)
                for key, gradient in changed.items():
                    self.filters[key] = stepped(key, self.filters[key], gradient)
                self.out = stepped("out", self.out, g * pooled)
                self.shift = stepped("shift", self.shift, down)
                self.bias = stepped("bias", self.bias, g)
                touched = np.flatnonzero(moved[: len(slots)].any(1))
                own, back = np.unique(slots[touched], return_inverse=True)
                gradient = np.zeros((len(own), DIM), np.float32)
                np.add.at(gradient, back.ravel(), np.repeat(moved[touched], slots.shape[1], axis=0))
                seen["embedding"][own] += gradient * gradient
                self.embedding[own] -= rate * gradient / np.sqrt(seen["embedding"][own] + 1e-6)

    def calibrate(self, labels: np.ndarray, logits: np.ndarray, languages: np.ndarray) -> None:
        """Set each language's offset to the boundary with the smallest balanced error."""
        overall = _boundary(labels, logits)
        for k in range(len(self.offsets)):
            own = languages == k
            enough = min(labels[own].sum(), (1 - labels[own]).sum()) >= 10
            self.offsets[k] = _boundary(labels[own], logits[own]) if enough else overall


def _boundary(labels: np.ndarray, logits: np.ndarray) -> float:
    """The logit that splits the classes best; the middle of the gap it lies in."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.argsort(logits)
    z, y = logits[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(y)]) / y.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - y)]) / (1 - y).sum()
    cuts = np.flatnonzero(missed + alarms == (missed + alarms)[1:-1].min())
    cuts = cuts[(cuts > 0) & (cuts < len(z))]
    widest = cuts[np.argmax(z[cuts] - z[cuts - 1])]
    return float((z[widest] + z[widest - 1]) / 2)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, label, language, slots) of each labelled text."""
    words = _function_words()
    for batch in batches:
        ids, labels = batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()
        for t in tokens(batch.column("text"), LETTERS_DIGITS_MARKS, lower=True):
            hashes = t.hashes()
            slots, languages = word_slots(t, hashes), guessed_language(t, hashes, words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids[t.rows], pa.int64()), "label": pa.array(labels[t.rows], pa.int32()),
                "language": pa.array(languages, pa.int32()),
                "slots": [slots[a:b].astype("<i4").tobytes() for a, b in zip(t.first[:-1], t.first[1:])],
            })


def _learn(batches: Iterator[pa.RecordBatch]) -> TextCnn:
    rows = []
    for batch in batches:
        order = mixed(np.array(batch.column("doc_id").to_pylist(), np.int64).view(np.uint64)).tolist()
        rows += zip(order, *(batch.column(c).to_pylist() for c in ("label", "language", "slots")))
    rows.sort()
    slots = [np.frombuffer(row[3], "<i4").reshape(-1, 1 + len(STEMS)) for row in rows]
    model = TextCnn()
    if not rows:
        return model
    # One text in five is kept from the updates and sets the thresholds.
    trained = [k for k in range(len(rows)) if k % 5]
    model.train([(rows[k][1], slots[k]) for k in trained])
    rest = range(0, len(rows), 5)
    logits = np.array([model.logits(slots[k], np.array([len(slots[k])]))[0] for k in rest])
    model.calibrate(np.array([rows[k][1] for k in rest]), logits, np.array([rows[k][2] for k in rest]))
    return model


def fit(sample: DataFrame) -> TextCnn:
    """The classifier learnt from a bounded sample of (doc_id, text, label).

    Texts are hashed where they lie; one task makes all updates, in an order
    that the ids fix, and returns the parameters, whose size is fixed.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle

        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(vars(_learn(batches)))]})

    import pickle

    rows = map_batches(sample, _features, "doc_id long, label int, language int, slots binary")
    model = TextCnn()
    vars(model).update(pickle.loads(map_batches(rows.repartition(1), learn, "model binary").first()["model"]))
    return model


def text_scores(texts: pa.Array, model: TextCnn) -> np.ndarray:
    """Probability that each text is toxic."""
    out = np.empty(len(texts))
    words = _function_words()
    for t in tokens(texts, LETTERS_DIGITS_MARKS, lower=True):
        hashes = t.hashes()
        logits = model.logits(word_slots(t, hashes), t.counts()) - model.offsets[guessed_language(t, hashes, words)]
        out[t.rows] = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    return out


def toxicity_scores(docs: DataFrame, model: TextCnn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every row.

    Null and empty texts hold no word and get the score of silence. Repeated
    rows and rows without an id are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text_scores(batch.column(1), shared.value))], ["doc_id", "score"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS
) -> TextCnn:
    """A classifier learnt from the labelled documents that `usable`, a condition on doc_id, allows."""
    return fit(training_sample(docs, labels, label, usable, max_rows))
