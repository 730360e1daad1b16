"""Toxicity by a classifier chain of linear models.

Categories are predicted one after the other; each model also sees the probabilities of the categories
before it. For training, those probabilities come from models that had not seen the document (out of
fold), as they will at prediction. Models are logistic regressions on how many distinct words of a text have
the features that best tell the categories apart. A word's features are itself and its beginnings, so that
inflected and compound forms count together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from galeforce.llm.bpe import groups
from galeforce.llm.learned import forget

# Training sees this many labelled documents at most, and keeps this many features of each category.
SAMPLE_DOCUMENTS = 4_000
FEATURES = 256
LEAST_DOCUMENTS = 5  # that hold a feature, for it to be kept
FOLDS = 3
PENALTY = 0.1
ITERATIONS = 200

BEGINNINGS = (4, 5, 6, 7)  # letters
KNOWN_WORDS = 100_000  # kept by each worker process; more take memory and save no time

_LETTERS = {c: " " for c in range(128) if not chr(c).isalpha()}


def word_set(text: str | None) -> set[str]:
    """The distinct words of a text in lower case; ASCII signs and digits part words."""
    return set((text or "").lower().translate(_LETTERS).split())


def word_features(word: str) -> list[str]:
    """The word, marked as whole, and its beginnings."""
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and, last, the intercept: penalised logistic regression by accelerated gradient descent."""
    inputs = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    labels = labels.astype(np.float32)
    weights = moved = np.zeros(inputs.shape[1], np.float32)
    penalty = np.append(np.full(features.shape[1], PENALTY), 0.0).astype(np.float32)
    vector = np.ones(inputs.shape[1], np.float32)
    for _ in range(20):  # the largest eigenvalue bounds the curvature
        vector = inputs.T @ (inputs @ vector)
        size = np.linalg.norm(vector)
        vector /= size
    rate = np.float32(1 / (0.25 * size * 1.1 + PENALTY))
    for step in range(ITERATIONS):
        slope = inputs.T @ (1 / (1 + np.exp(-(inputs @ moved))) - labels) + penalty * moved
        ahead = moved - rate * slope
        moved = ahead + np.float32(step / (step + 3)) * (ahead - weights)
        weights = ahead
    return weights


def predict_logistic(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1])))


@dataclass
class Chain:
    """The places of the features that count, and one model per category in order."""

    categories: list[str]
    places: dict[str, int]
    models: list[np.ndarray]

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}  # places of the features of each word met so far

    def places_of(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        # Most words have none, and all empty tuples are one object.
        found = self.known[word] = tuple([self.places[f] for f in word_features(word) if f in self.places])
        return found

    def features(self, texts: list[str | None]) -> np.ndarray:
        """log(1 + number of distinct words with the feature), a row per text."""
        found = np.zeros((len(texts), len(self.places)), np.float32)
        for row, text in enumerate(texts):
            hits: list[int] = []
            for word in word_set(text):
                places = self.known.get(word)
                hits += self.places_of(word) if places is None else places
            found[row] = np.bincount(hits, minlength=len(self.places)) if hits else 0
        return np.log1p(found)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each category for each text."""
        seen = self.features(texts)
        for model in self.models:
            seen = np.column_stack([seen, predict_logistic(model, seen)])
        return seen[:, len(self.places) :]


def train_chain(categories: list[str], features: list[str], texts: list[str | None], labels: np.ndarray) -> Chain:
    """One model per column of ``labels``, each trained with out-of-fold probabilities of those before."""
    chain = Chain(categories, {f: i for i, f in enumerate(features)}, [])
    seen = chain.features(texts)
    fold = np.arange(len(texts)) % FOLDS
    for column in labels.T:
        chain.models.append(fit_logistic(seen, column))
        unseen = np.empty(len(texts))
        for f in range(FOLDS):
            unseen[fold == f] = predict_logistic(fit_logistic(seen[fold != f], column[fold != f]), seen[fold == f])
        seen = np.column_stack([seen, unseen]).astype(np.float32)
    return chain


def telling_features(texts: list[str | None], labels: np.ndarray) -> list[str]:
    """For each category, the features whose presence differs most between its two sides (chi squared)."""
    places: dict[str, list[int]] = {}
    for row, text in enumerate(texts):
        for feature in {f for word in word_set(text) for f in word_features(word)}:
            places.setdefault(feature, []).append(row)
    common = {f: np.array(rows) for f, rows in places.items() if len(rows) >= LEAST_DOCUMENTS}
    chosen: set[str] = set()
    for column in labels.T:
        share = column.mean()
        spread = max(share * (1 - share), 1e-9)
        gain = {f: (column[r].sum() - len(r) * share) ** 2 / (len(r) * spread) for f, r in common.items()}
        chosen.update(sorted(gain, key=lambda f: (-gain[f], f))[:FEATURES])
    return sorted(chosen)


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain | None:
    """A chain for ``categories``, columns of ``labels`` (doc_id, 0 or 1 each); None without labelled texts.

    Labels that are null are left out, as are documents of null text.
    """
    whole = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories).distinct()
    sample = whole.orderBy(F.xxhash64("doc_id"), *categories).limit(SAMPLE_DOCUMENTS)
    sample = sample.select("doc_id", F.array(*categories).alias("labels"))
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id").select("text", "labels").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.text, r.labels))
    texts, marks = [r.text for r in rows], np.array([r.labels for r in rows], dtype=np.float64)
    return train_chain(categories, telling_features(texts, marks), texts, marks)


def score(docs: DataFrame, chain: Chain | None, categories: list[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, the columns ``keep`` and the probability of each category, p_<category>.

    A null text counts as empty; without a chain all probabilities are 0. Only doc_id, text and ``keep`` are read.
    With ``keep``, rows can be chosen by their probabilities without a join back to ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    kept = ["doc_id", *(c for c in keep if c != "doc_id")]
    names = [*kept, *(f"p_{c}" for c in categories)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in groups(batches, "text"):
            texts = batch.column("text").to_pylist()
            chances = shared.value.predict(texts) if shared.value else np.zeros((len(texts), len(categories)))
            columns = [*map(batch.column, kept), *(pa.array(c.astype(np.float64)) for c in chances.T)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    read = docs.select(F.col("doc_id").cast("long"), *kept[1:], *(["text"] if "text" not in kept else []))
    schema = StructType([*(read.schema[c] for c in kept), *(StructField(n, DoubleType()) for n in names[len(kept) :])])
    return read.mapInArrow(run, schema)
