"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams and of itself,
all hashed into one table; a text is the average of its words; a softmax layer
gives the probability.  Embeddings and layer are trained together.  A
misspelling that was never seen shares most n-grams with the word it stands for.

Both layers are linear, so once trained, a word adds a single number to the
score of a text, and each distinct word is computed once per task.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import WordVectors, labelled_sample, text_sums

BUCKETS = 1 << 17
WIDTH = 8
GRAMS = (3, 4, 5)
SIGNS = "\"'.,;:!?()[]{}<>|/\\#$%&*+-=_~^`@"
#: Averages of many words are small; this factor lets the layers work at usual rates.
SCALE = 50.0
STEPS, RATE, DECAY = 60, 0.03, 1e-5
#: A bucket counts half if its texts' labels lie this many standard deviations from the
#: average, and less the nearer they are to it, where they tell little but the sample's noise.
SIGNAL = 7.0
#: Labelled documents that a model is trained on at most.
SAMPLE = 3000


def subwords(word: str) -> list[int]:
    """Buckets of a word and its n-grams, without signs around it and in lower case."""
    word = f"<{word.strip(SIGNS).lower()}>"
    if len(word) == 2:
        return []
    grams = [word] + [word[i:i + n] for n in GRAMS for i in range(len(word) - n + 1)]
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


class SubwordModel:
    """The trained weights: what each bucket adds to the log odds, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.table = WordVectors(self._words, 2)

    def __reduce__(self):
        return SubwordModel, (self.weights, self.bias)

    def _words(self, words: list[str]) -> np.ndarray:
        """For each word its weight and 1, or zeros for mere signs."""
        found = [subwords(w) for w in words]
        return np.array([(self.weights[g].mean(), 1.0) if g else (0.0, 0.0) for g in found]).reshape(-1, 2)

    def scores(self, texts: pa.Array) -> np.ndarray:
        sums = text_sums(texts, self.table)
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] / np.maximum(sums[:, 1], 1), -30, 30)))


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> SubwordModel:
    """Fit embeddings and softmax layer together by gradient steps over all texts (Adam)."""
    rows: dict[str, int] = {}
    words = [np.array([rows.setdefault(w, len(rows)) for w in t.split()], np.int64) for t in texts]
    gathered, ends = array("i"), array("q")
    for w in rows:
        gathered.extend(subwords(w))
        ends.append(len(gathered))
    gram, sizes, n_words = np.array(gathered), np.diff(np.array(ends), prepend=0), len(rows)
    gram_word = np.repeat(np.arange(n_words, dtype=np.int32), sizes)
    # One entry per text and distinct word, with the word's share of the text.
    entries = [np.unique(w[sizes[w] > 0], return_counts=True) for w in words]
    text = np.repeat(np.arange(len(texts)), [len(u) for u, _ in entries])
    word = np.concatenate([u for u, _ in entries]) if entries else np.zeros(0, np.int64)
    share = np.concatenate([c / c.sum() for _, c in entries]) if entries else np.zeros(0)
    share = share * SCALE
    rate = labels.mean() if len(labels) else 0.0
    seen, toxic = (np.bincount(gram, np.bincount(word, weight, n_words)[gram_word], BUCKETS)
                   for weight in (None, labels[text]))
    signal = np.abs(toxic - rate * seen) / np.sqrt(np.maximum(seen, 1) * max(rate * (1 - rate), 1e-9))
    trust = signal ** 8 / (signal ** 8 + SIGNAL ** 8)
    gram_share = trust[gram] / sizes[gram_word]
    felt = trust[gram] > 1e-5  # the rest would change no score by as much as rounding does
    gram, gram_word, gram_share = gram[felt], gram_word[felt], gram_share[felt]
    random = np.random.default_rng(seed)
    parts = [np.zeros((BUCKETS, WIDTH)), random.normal(0, 0.5, (WIDTH, 2)),
             # A text that says nothing scores as the average text does.
             np.log([max(1 - rate, 1e-3), max(rate, 1e-3)])]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    wanted = np.stack([1 - labels, labels], axis=1)
    for step in range(1, STEPS + 1 if len(labels) else 1):
        embeddings, layer, bias = parts
        # The layer is applied to the buckets first: the sums are then of two numbers each.
        outputs = embeddings @ layer
        logits = np.empty((len(texts), 2))
        for k in (0, 1):
            of_word = np.bincount(gram_word, outputs[gram, k] * gram_share, n_words)
            logits[:, k] = bias[k] + np.bincount(text, of_word[word] * share, len(texts))
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - wanted) / len(texts)
        of_gram = np.stack([np.bincount(gram, np.bincount(word, error[text, k] * share, n_words)[gram_word]
                                        * gram_share, BUCKETS) for k in (0, 1)], axis=1)
        slopes = [of_gram @ layer.T + DECAY * embeddings, embeddings.T @ of_gram + DECAY * layer, error.sum(axis=0)]
        for p, m, v, g in zip(parts, first, second, slopes):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    embeddings, layer, bias = parts
    difference = layer[:, 1] - layer[:, 0]
    return SubwordModel((SCALE * trust * (embeddings @ difference)).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE,
        left_out: tuple[int, int] | None = None) -> SubwordModel:
    """Train on at most ``sample`` labelled documents; without any, all texts score alike."""
    return train(*labelled_sample(docs, labels, label, sample, left_out))


def with_score(docs: DataFrame, model: SubwordModel, column: str = "score") -> DataFrame:
    """Add the probability that a document is toxic, replacing a column of that name.

    A text without words, and null, gets what the bias alone says.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))
    return docs.withColumn(column, score(docs["text"]))
