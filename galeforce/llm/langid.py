"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's bytes from both ends and gives every position a probability for
each language; a document's probabilities are the means over all its positions. It is small enough to be
trained on the driver, by backpropagation through time, on a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
UNITS = 8  # in each direction
WINDOW = 96  # bytes that the network reads at once
# Training sees this many documents at most, WINDOWS windows from anywhere in each.
SAMPLE_DOCUMENTS = 6_000
WINDOWS = 3
STEPS = 350
BATCH = 256
ROWS = 4_096  # windows scored together


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """One gated recurrent layer; inputs are bytes, so their weights are a table with a row per byte."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.table = rng.normal(0, 0.3, (256, 3 * UNITS)).astype(np.float32)
        self.recurrent = rng.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32)

    def forward(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, (time, window, unit); ``keep`` gets what ``backward`` needs."""
        state = np.zeros((windows.shape[1], UNITS), np.float32)
        states = np.empty((*windows.shape, UNITS), np.float32)
        for t, column in enumerate(windows):
            inputs, past = self.table[column], state @ self.recurrent
            gates = sigmoid(inputs[:, : 2 * UNITS] + past[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            fresh = np.tanh(inputs[:, 2 * UNITS :] + reset * past[:, 2 * UNITS :])
            if keep is not None:
                keep.append((state, past, update, reset, fresh))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    def backward(self, windows: np.ndarray, keep: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of the table and the recurrent weights, given those of the states."""
        table, recurrent = np.zeros_like(self.table), np.zeros_like(self.recurrent)
        carried = np.zeros_like(slopes[0])
        for t in reversed(range(len(windows))):
            state, past, update, reset, fresh = keep[t]
            slope = slopes[t] + carried
            to_fresh = slope * (1 - update) * (1 - fresh**2)
            to_update = slope * (state - fresh) * update * (1 - update)
            to_reset = to_fresh * past[:, 2 * UNITS :] * reset * (1 - reset)
            inputs = np.concatenate([to_update, to_reset, to_fresh], axis=1)
            inner = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
            np.add.at(table, windows[t], inputs)
            recurrent += state.T @ inner
            carried = slope * update + inner @ self.recurrent.T
        return [table, recurrent]


class Network:
    """Both directions and the layer that labels each position."""

    def __init__(self, languages: list[str], seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.out = rng.normal(0, 0.3, (2 * UNITS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def positions(self, windows: np.ndarray, ahead: list | None = None, back: list | None = None):
        """States and language probabilities of every position; ``windows`` is (time, window)."""
        states = np.concatenate(
            [self.ahead.forward(windows, ahead), self.back.forward(windows[::-1], back)[::-1]], axis=2
        )
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return states, scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, windows: np.ndarray, real: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all real positions."""
        ahead: list = []
        back: list = []
        states, chances = self.positions(windows, ahead, back)
        slopes = chances.copy()
        slopes[:, np.arange(len(labels)), labels] -= 1
        slopes *= real[:, :, None] / real.sum()
        flat = slopes.reshape(-1, slopes.shape[2])
        to_states = slopes @ self.out.T
        return [
            *self.ahead.backward(windows, ahead, to_states[:, :, :UNITS]),
            *self.back.backward(windows[::-1], back, to_states[::-1, :, UNITS:]),
            states.reshape(-1, 2 * UNITS).T @ flat,
            flat.sum(axis=0),
        ]

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.table, self.ahead.recurrent, self.back.table, self.back.recurrent, self.out, self.bias]

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Adam on random batches."""
        rng = np.random.default_rng(seed)
        windows, real = padded(texts)
        means = [np.zeros_like(w) for w in self.weights()]
        squares = [np.zeros_like(w) for w in self.weights()]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(texts), BATCH)
            slopes = self.gradients(windows[:, rows], real[:, rows], labels[rows])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, slope, mean, square in zip(self.weights(), slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each (not empty) text, over all of its bytes."""
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        owner = np.repeat(np.arange(len(texts)), counts)
        windows, real = padded([t[i : i + WINDOW] for t in texts for i in range(0, len(t), WINDOW)])
        pooled = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(owner), ROWS):
            some = slice(at, at + ROWS)
            chances = self.positions(windows[:, some])[1]
            np.add.at(pooled, owner[some], np.einsum("twc,tw->wc", chances, real[:, some]))
        return pooled / pooled.sum(axis=1, keepdims=True)


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts of up to WINDOW bytes as columns, and which of their places are real."""
    joined = np.frombuffer(b"".join(t.ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)
    lengths = np.array([len(t) for t in texts])
    real = (np.arange(WINDOW) < lengths[:, None]).astype(np.float32)
    return np.ascontiguousarray(joined.T), np.ascontiguousarray(real.T)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit(labelled: DataFrame) -> Network | None:
    """A network trained on ``labelled`` (text, lang); None if no row has a language and a letter."""
    spread = F.xxhash64("text")
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    sample = usable.select("text", "lang", spread.alias("spread")).orderBy("spread").limit(SAMPLE_DOCUMENTS)
    places = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS)), lambda i: F.pmod(F.hash("spread", i), F.length("text")) + 1)
    cut = sample.select("lang", F.explode(places).alias("at"), "text")
    rows = cut.select("lang", F.expr(f"substring(text, at, {WINDOW})").alias("part")).collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    network = Network(languages)
    labels = np.array([languages.index(r.lang) for r in rows])
    network.train([r.part.encode()[:WINDOW] for r in rows], labels)
    return network


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, lang_pred and score, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a network.
    Only ``text`` is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                readable = np.array(part.column("readable").to_pylist(), dtype=bool)
                found, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                texts = [t.encode() for t, ok in zip(part.column("text").to_pylist(), readable, strict=True) if ok]
                if model and texts:
                    chances = model.documents(texts)
                    found[readable] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
                    score[readable] = chances.max(axis=1)
                columns = [part.column(id_col), pa.array(found, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(id_col, "text", has_letter(F.col("text")).alias("readable"))
    return named.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
