"""Toxicity scores from a convolutional text classifier.

Every word is embedded by hashing: the sum of a vector for the word and one
for its first letters, which lets inflected and compound forms share what was
learned. Filters over one, two and three words slide along the whole text, each
filter keeps its highest response (max pooling), and a logistic layer turns
these into a score. Training runs in numpy on a bounded sample of labelled
documents. Embeddings start from each word's association with toxic documents,
so that few labels are enough.

Scores never depend on language. Thresholds do: each language gets the one that
best separates its own labelled documents, as far as it has enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.words import slices, word_hashes

WIDTHS = (1, 2, 3)
STEM_BYTES = 4
BUCKETS = 1 << 16


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word its two rows in the embedding table (word and stem), and
    the index of each text's first word."""
    words, bounds, stems = word_hashes(texts, STEM_BYTES)
    pair = np.stack([words >> np.uint64(48), (stems >> np.uint64(48)) + np.uint64(BUCKETS)], axis=1)
    return pair.astype(np.int32), bounds


@dataclass
class TextClassifier:
    """Embedding table, one filter bank per width, and the logistic layer."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def pooled(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter in every text, at least 0, and the
        word where it begins (-1 where no response is above 0)."""
        vectors = self.embedding[words[:, 0]] + self.embedding[words[:, 1]]
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        highest, place = [], []
        for bank in self.filters:
            width, _, count = bank.shape
            best = np.zeros((len(bounds) - 1, count), np.float32)
            where = np.full(best.shape, -1)
            runs = len(vectors) - width + 1
            if runs > 0:
                response = sum(vectors[k : k + runs] @ bank[k] for k in range(width))
                response[text[:runs] != text[width - 1 :]] = 0
                starts = bounds[:-1]
                full = np.flatnonzero((starts < runs) & (np.diff(bounds) > 0))
                if len(full):
                    best[full] = np.maximum(np.maximum.reduceat(response, starts[full], axis=0), 0)
                    rows, columns = np.nonzero(response >= np.maximum(best[text[:runs]], 1e-9))
                    where[text[rows], columns] = rows
            highest.append(best)
            place.append(where)
        return np.concatenate(highest, axis=1), np.concatenate(place, axis=1)

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        vectors = self.embedding[words[:, 0]] + self.embedding[words[:, 1]]
        total = np.full(len(bounds) - 1, self.bias)
        filled = np.flatnonzero(np.diff(bounds) > 0)
        column = 0
        for bank in self.filters:
            width, _, count = bank.shape
            part = self.weights[column : column + count]
            column += count
            if not len(filled):
                continue
            response = np.zeros((len(vectors), count), np.float32)
            runs = len(vectors) - width + 1
            for k in range(width if runs > 0 else 0):
                response[:runs] += vectors[k : k + runs] @ bank[k]
            for back in range(1, width):  # runs that would reach into the next text
                response[np.maximum(bounds[1:][filled] - back, bounds[:-1][filled])] = 0
            total[filled] += np.maximum(np.maximum.reduceat(response, bounds[:-1][filled], axis=0), 0) @ part
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def association(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much oftener than expected each embedding row occurs in toxic
    documents, in standard deviations."""
    seen, toxic = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    for words, label in zip(documents, labels, strict=True):
        own = np.unique(words)
        seen[own] += 1
        toxic[own] += label
    expected = seen * labels.mean()
    return (toxic - expected) / np.sqrt(expected + 1)


def train(
    documents: list[np.ndarray],
    labels: np.ndarray,
    languages: list[str | None],
    dims: int = 8,
    filters: int = 8,
    epochs: int = 8,
    batch: int = 64,
    rate: float = 0.02,
    seed: int = 3,
) -> TextClassifier:
    """Fit a classifier to documents given as word buckets (two per word).
    With labels of one kind only, every score is their share."""
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, float)
    embedding = random.normal(0, 0.02, (2 * BUCKETS, dims)).astype(np.float32)
    banks = [random.normal(0, 0.2, (w, dims, filters)).astype(np.float32) for w in WIDTHS]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = TextClassifier(embedding, banks, np.zeros(len(WIDTHS) * filters, np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return model
    # A fifth of the sample stays out of the fit and sets the final scale and thresholds.
    fold = random.permutation(len(labels)) % 5
    fitted, checked = np.flatnonzero(fold > 0), np.flatnonzero(fold == 0)
    if len(set(labels[checked].tolist())) < 2 or len(set(labels[fitted].tolist())) < 2:
        fitted = checked = np.arange(len(labels))
    # Associations are dealt over the embedding's numbers, and each filter over
    # single words starts with one number, so that several different telling
    # words count for more than one.
    known = association([documents[i] for i in fitted], labels[fitted])
    embedding[np.arange(len(known)), random.integers(0, dims, len(known))] = np.clip(known, -1, 12) / 4
    banks[0][0] = np.eye(dims, filters)
    model.weights[:filters] = 0.5
    gradients = [np.zeros_like(x) for x in (*banks, model.weights)]
    for _ in range(epochs):
        for part in np.array_split(random.permutation(fitted), max(1, len(fitted) // batch)):
            words = np.concatenate([documents[i] for i in part])
            bounds = np.concatenate([[0], np.cumsum([len(documents[i]) for i in part])])
            features, place = model.pooled(words, bounds)
            guess = 1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -30, 30)))
            error = ((guess - labels[part]) / len(part)).astype(np.float32)
            steps = [features.T @ error]
            column = 0
            for bank in banks:
                width, _, count = bank.shape
                rows, which = np.nonzero(place[:, column : column + count] >= 0)
                at = place[rows, column + which]
                pull = error[rows] * model.weights[column + which]
                change = np.zeros_like(bank)
                for k in range(width):
                    vector = embedding[words[at + k, 0]] + embedding[words[at + k, 1]]
                    np.add.at(change[k].T, which, pull[:, None] * vector)
                    move = (-rate * pull[:, None] * bank[k][:, which].T).astype(np.float32)
                    np.add.at(embedding, words[at + k, 0], move)
                    np.add.at(embedding, words[at + k, 1], move)
                steps.append(change)
                column += count
            for value, memory, step in zip((model.weights, *banks), [gradients[-1], *gradients[:-1]], steps, strict=True):
                memory += step**2
                value -= rate * step / (np.sqrt(memory) + 1e-6)
            model.bias -= 5 * rate * float(error.sum())
    _calibrate(model, [documents[i] for i in checked], labels[checked], [languages[i] for i in checked])
    return model


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the highest F1, midway between the two scores it
    separates."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    last = int(np.argmax(f1))
    following = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float((scores[order[last]] + following) / 2)


def _calibrate(model: TextClassifier, documents: list[np.ndarray], labels: np.ndarray, languages: list[str | None]) -> None:
    """Rescale the logistic layer so that scores are probabilities on documents
    kept out of the fit, then choose the thresholds."""
    words = np.concatenate(documents)
    bounds = np.concatenate([[0], np.cumsum([len(d) for d in documents])])
    scores = model.score(words, bounds)
    logit = np.log(scores / (1 - scores))
    scale, shift = 1.0, 0.0
    for _ in range(200):  # the penalty keeps the scale finite when the classes separate fully
        guess = 1 / (1 + np.exp(-np.clip(scale * logit + shift, -30, 30)))
        scale -= 0.1 * (((guess - labels) * logit).mean() + 0.01 * (scale - 1))
        shift -= 0.5 * (guess - labels).mean()
    scale = max(scale, 0.1)
    model.weights *= np.float32(scale)
    model.bias = model.bias * scale + shift
    scores = model.score(words, bounds)
    model.threshold = _best_threshold(scores, labels)
    names = np.array([x or "" for x in languages])
    for name in sorted(set(names.tolist())):
        own = names == name
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= 5:
            model.thresholds[name] = _best_threshold(scores[own], labels[own])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str = "lang",
) -> TextClassifier:
    """Fit a classifier to the labelled documents, at most ``sample_rows`` of
    them: up to half toxic ones, chosen by a hash of their id. Labels other
    than 0 and 1 and documents with a null id or text are left out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null").distinct()
    half = sample_rows // 2
    chosen = [known.where(F.col("label") == kind).orderBy(F.xxhash64("id"), "id").limit(half) for kind in (0, 1)]
    sample = chosen[0].unionByName(chosen[1])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_buckets(batch.column(0))
            parts = pa.array([words[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
            yield pa.record_batch({"words": parts, "lang": batch.column(1), "label": batch.column(2)})

    rows = (
        texts.where("text is not null").join(F.broadcast(sample), "id").select("text", "lang", "label")
        .mapInArrow(buckets, "words binary, lang string, label int").toArrow()
    )
    documents = [np.frombuffer(w, np.int32).reshape(-1, 2) for w in rows["words"].to_pylist()]
    order = sorted(range(len(documents)), key=lambda i: (rows["label"][i].as_py(), len(documents[i]), documents[i].tobytes()[:64]))
    values = rows["label"].to_pylist()
    langs = rows["lang"].to_pylist()
    return train([documents[i] for i in order], np.array([values[i] for i in order], float), [langs[i] for i in order])


def score_documents(docs: DataFrame, model: TextClassifier, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score every document on its whole text: ``id_col``, ``score`` (0 to 1)
    and ``toxic``, whether the score reaches the threshold of its language.

    Null and empty texts get the score of a text without any telling word.
    Repeated rows are each scored. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: TextClassifier = shared.value
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                scores = fitted.score(*word_buckets(part.column(1)))
                limits = [fitted.thresholds.get(x or "", fitted.threshold) for x in part.column(2).to_pylist()]
                yield pa.record_batch({"id": part.column(0), "score": scores, "toxic": scores >= np.array(limits)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, toxic boolean").withColumnRenamed("id", id_col)
