"""Quality scores from random-indexing word vectors and a small network.

Every token has a sparse random index vector.  The vector of a word is the sum
of the index vectors that stand near it in the sample, so words used alike have
like vectors and nothing else has to be trained for them.  A document is the
average of its words; a network of two layers turns that into a probability,
whose temperature is set on documents that the network did not learn from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import WordVectors, labelled_sample, text_sums

WIDTH, NONZERO, WINDOW = 64, 4, 2
HIDDEN, STEPS, RATE, DECAY = 32, 400, 0.01, 1e-3
#: A token needs a vector only if it stands in this many texts of the sample.
LEAST_TEXTS = 5
#: Labelled documents that a model is trained on at most.
SAMPLE = 4000
#: Texts of the sample whose words are held at once.
POOLED_TEXTS = 500
#: Stands for a word that repeats the one before it.
AGAIN = "\x00again"
TEMPERATURES = np.geomspace(0.25, 8, 41)

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+|\x00again")


def words_of(text: str) -> list[str]:
    words = text.split()
    return [AGAIN if a == b else b for a, b in zip([None, *words], words)]


def index_vector(token: str) -> np.ndarray:
    """The fixed random vector of a token: a few entries of 1 or -1."""
    random = np.random.default_rng(zlib.crc32(token.encode()))
    vector = np.zeros(WIDTH, np.float32)
    vector[random.choice(WIDTH, NONZERO, replace=False)] = random.choice([-1, 1], NONZERO)
    return vector


def context_vectors(texts: Iterable[list[str]]) -> dict[str, np.ndarray]:
    """Unit vectors of all common tokens, from the tokens around them.

    Texts are taken one by one and held as numbers, so each token is in memory once.
    """
    known: dict[str, int] = {}
    held = [np.array([known.setdefault(t, len(known)) for t in text], np.int32) for text in texts]
    found = np.zeros(len(known), np.int64)
    for text in held:
        found[np.unique(text)] += 1
    row_of = np.where(found >= LEAST_TEXTS, np.cumsum(found >= LEAST_TEXTS), 0)
    rows = {t: int(row_of[k]) for t, k in known.items() if row_of[k]}
    index = np.stack([np.zeros(WIDTH, np.float32), *map(index_vector, rows)])
    # Row 0 stands for rare tokens and for the gaps between texts.
    gap = np.zeros(WINDOW, np.int64)
    ids = np.concatenate([gap, *(part for text in held for part in (row_of[text], gap))])
    order = WINDOW + np.argsort(ids[WINDOW:len(ids) - WINDOW], kind="stable")
    total = np.zeros_like(index)
    for at in range(0, len(order), 100_000):
        here = order[at:at + 100_000]
        near = sum(index[ids[here + o]] for o in range(-WINDOW, WINDOW + 1) if o)
        own, first = np.unique(ids[here], return_index=True)
        total[own] += np.add.reduceat(near, first, axis=0)
    total /= np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    return {t: total[k] for t, k in rows.items()}


class QualityModel:
    """Word vectors and layers; scores texts with each distinct word computed once."""

    def __init__(self, vectors: dict[str, np.ndarray], layers: list[np.ndarray], temperature: float = 1.0):
        self.vectors, self.layers, self.temperature = vectors, layers, temperature
        self.table = WordVectors(self._words, WIDTH + 1, words_of)

    def __reduce__(self):
        return QualityModel, (self.vectors, self.layers, self.temperature)

    def _words(self, words: list[str]) -> np.ndarray:
        """For each word the sum of its known tokens' vectors, and their number."""
        rows = np.zeros((len(words), WIDTH + 1), np.float32)
        for row, word in zip(rows, words):
            for token in _TOKEN.findall(word.lower()):
                if (vector := self.vectors.get(token)) is not None:
                    row[:WIDTH] += vector
                    row[WIDTH] += 1
        return rows

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """The average vector of each text; a text without known words is like the average text."""
        sums = text_sums(texts, self.table)
        return np.where(sums[:, WIDTH:] > 0, sums[:, :WIDTH] / np.maximum(sums[:, WIDTH:], 1), self.layers[0])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        mean, spread, inner, inner_bias, outer, outer_bias = self.layers
        return np.maximum((pooled - mean) / spread @ inner + inner_bias, 0) @ outer + outer_bias[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pooled(texts)) / self.temperature, -30, 30)))


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> QualityModel:
    """Fit the network (Adam) on four of five texts and its temperature on the fifth."""
    vectors = context_vectors([t for w in words_of(x) for t in _TOKEN.findall(w.lower())] for x in texts)
    random = np.random.default_rng(seed)
    parts = [random.normal(0, (2 / WIDTH) ** 0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN),
             random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, [np.zeros(WIDTH), np.ones(WIDTH), *parts])
    if len(labels) == 0:
        return model
    pooled = np.zeros((len(texts), WIDTH))
    for at in range(0, len(texts), POOLED_TEXTS):
        pooled[at:at + POOLED_TEXTS] = model.pooled(pa.array(texts[at:at + POOLED_TEXTS], pa.string()))
        model.table.reset()
    model.layers[:2] = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    kept = np.arange(len(labels)) % 5 == 4
    inputs, wanted = ((pooled - model.layers[0]) / model.layers[1])[~kept], labels[~kept]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        inner, inner_bias, outer, outer_bias = parts
        hidden = np.maximum(inputs @ inner + inner_bias, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ outer + outer_bias, -30, 30))) - wanted) / len(wanted)
        back = np.outer(error, outer) * (hidden > 0)
        slopes = [inputs.T @ back + DECAY * inner, back.sum(axis=0), hidden.T @ error + DECAY * outer,
                  error.sum(keepdims=True)]
        for p, m, v, g in zip(parts, first, second, slopes):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if kept.any():
        signed = model.logits(pooled[kept]) * (2 * labels[kept] - 1)
        losses = [np.logaddexp(0, -signed / t).mean() for t in TEMPERATURES]
        model.temperature = float(TEMPERATURES[int(np.argmin(losses))])
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE,
        left_out: tuple[int, int] | None = None) -> QualityModel:
    """Train on at most ``sample`` labelled documents; without any, the scores mean nothing."""
    return train(*labelled_sample(docs, labels, label, sample, left_out))


def with_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add the probability that a document is good, replacing a column of that name.

    A text without known words, and null, is scored as the average text is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))
    return docs.withColumn(column, score(docs["text"]))
