"""Text quality from random-indexing word vectors and a small network.

Random indexing: each word has a fixed sparse random vector, and a word's
context vector sums the random vectors of its neighbours. Words that the
training texts lack take the vector of their shape (case, digits and signs).
A document is the mean of its word vectors. A two-layer network turns it into
a logit, and a temperature fitted on texts that the network has not seen turns
the logit into a calibrated probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import release_memory, slices, texts_of
from ledgerlens.llm.words import CASED_WORDS, hash_words, text_bytes

# Upper case, lower case (and all beyond ASCII) and digits become one sign each.
SHAPES = bytes(32 if CASED_WORDS[b] == 32 else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127
               else 48 if 48 <= b <= 57 else b for b in range(256))
# Word hashes are even and shape hashes odd.
SHAPE = np.uint64(1)
# Stands for a word that repeats the one before it.
REPEATED = np.uint64(2)


@dataclass
class QualityModel:
    """Word vectors and network weights; `words` are sorted hashes."""

    words: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, texts: pa.Array) -> np.ndarray:
        return pool(word_ids(cased_and_shapes(texts), self.words), self.vectors)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality of each text."""
        logits = forward((self.pooled(texts) - self.mean) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -500, 500)))


def cased_and_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their shapes, and the first word of each text, with the end."""
    parts, first = [(np.empty(0, np.uint64),) * 2], [np.zeros(1, np.int64)]
    for start, stop in slices(texts):
        data, at = text_bytes(texts[start:stop])
        words, begins = hash_words(data.translate(CASED_WORDS), at)
        shapes = hash_words(data.translate(SHAPES), at)[0]
        again = np.append(False, words[1:] == words[:-1])[:len(words)]
        again[begins[:-1][begins[:-1] < len(words)]] = False
        words[again] = REPEATED
        shapes[again] = REPEATED
        parts.append((words & ~SHAPE, shapes | SHAPE))
        first.append(first[-1][-1] + begins[1:])
    words, shapes = (np.concatenate(p) for p in zip(*parts, strict=True))
    return words, shapes, np.concatenate(first)


def word_ids(hashed: tuple[np.ndarray, ...], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector number of every word (its shape's, or the last one, if unknown), and text starts."""
    words, shapes, first = hashed
    out = np.full(len(words), len(known))
    for hashes in (shapes, words):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        out = np.where(known[at] == hashes, at, out)
    return out, first


def pool(ids: tuple[np.ndarray, np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, with the logarithm of its length."""
    numbers, first = ids
    out = np.zeros((len(first) - 1, vectors.shape[1] + 1), np.float32)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if b > a:
            out[i, :-1] = vectors[numbers[a:b]].mean(axis=0)
        out[i, -1] = np.log1p(b - a)
    return out


def context_vectors(hashed: tuple[np.ndarray, ...], dimensions: int, least: int, most: int, seed: int):
    """Sorted word and shape hashes, and their context vectors plus one for unknown words."""
    words, shapes, first = hashed
    known = []
    for hashes in (words, shapes):
        found, counts = np.unique(hashes, return_counts=True)
        keep = np.argsort(-counts, kind="stable")[:most]
        known.append(found[keep][counts[keep] >= least])
    known = np.sort(np.concatenate(known))
    ids, _ = word_ids(hashed, known)
    random = np.random.default_rng(seed)
    index = random.choice([-1, 0, 1], (len(known) + 1, dimensions), p=[0.05, 0.9, 0.05]).astype(np.float32)
    vectors = np.zeros_like(index)
    inner = np.ones(len(ids), bool)
    inner[first[1:-1][first[1:-1] < len(ids)]] = False
    codes, counts = np.unique((ids[:-1] * (len(known) + 1) + ids[1:])[inner[1:]], return_counts=True)
    neighbours = np.divmod(codes, len(known) + 1)
    for word, other in (neighbours, neighbours[::-1]):
        order = np.argsort(word, kind="stable")
        rows, columns, weights = word[order], other[order], counts[order].astype(np.float32)
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        for a in range(0, len(begins), 4096):
            some = begins[a:a + 4096]
            stop = begins[a + 4096] if a + 4096 < len(begins) else len(rows)
            terms = index[columns[some[0]:stop]] * weights[some[0]:stop, None]
            vectors[rows[some]] += np.add.reduceat(terms, some - some[0], axis=0)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return known, vectors / np.maximum(norms, 1) + index / np.sqrt(dimensions * 0.1)


def forward(inputs: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    first, first_bias, second, second_bias = layers
    hidden = np.tanh(inputs @ first + first_bias)
    return hidden, hidden @ second + second_bias[0]


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int, steps: int, seed: int,
                  decay: float = 0.003, rate: float = 0.01) -> list[np.ndarray]:
    """Two layers fitted with Adam to log loss."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        activity, logits = forward(inputs, layers)
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels) / len(labels)
        back = np.outer(error, layers[2]) * (1 - activity ** 2)
        gradients = [inputs.T @ back, back.sum(axis=0), activity.T @ error, np.array([error.sum()])]
        for i, gradient in enumerate(gradients):
            gradient = gradient + decay * layers[i] * (i % 2 == 0)
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    choices = np.geomspace(0.1, 10, 81)
    losses = [np.logaddexp(0, -np.where(labels == 1, logits, -logits) / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def sampled_words(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """order, quality, and hashed words and shapes of a sample of labelled documents.

    The sample is chosen by doc_id alone, so only the texts in it are read further, and the tasks hash them.
    """
    graded = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = (docs.groupBy("doc_id").count().where("count = 1").join(graded, "doc_id")
              .withColumn("order", F.xxhash64("doc_id")).orderBy("order").limit(rows).select("doc_id", "quality", "order"))

    def hash_texts(batches):
        for batch in batches:
            for first, last in slices(batch.column(2)):
                words, shapes, at = cased_and_shapes(batch.column(2)[first:last])
                own = [pa.array([w[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
                       for w in (words, shapes)]
                yield pa.record_batch([batch.column(0)[first:last], batch.column(1)[first:last], *own],
                                      names=["order", "quality", "words", "shapes"])
        release_memory()

    return texts_of(docs).join(F.broadcast(chosen), "doc_id").select("order", "quality", "text").mapInArrow(
        hash_texts, "order long, quality double, words binary, shapes binary")


def hashed_sample(batches: Iterable[pa.RecordBatch]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Hashes of all sampled words and shapes with the texts' starts, and the quality labels."""
    parts = {"words": [np.empty(0, np.uint64)], "shapes": [np.empty(0, np.uint64)]}
    lengths, quality = [np.zeros(1, np.int64)], [np.empty(0)]
    for batch in batches:
        for name, hashes in parts.items():
            data, at = text_bytes(batch[name])
            hashes.append(np.frombuffer(data, np.uint64))
        lengths.append(np.diff(at) // 8)
        quality.append(batch["quality"].to_numpy())
    words, shapes = (np.concatenate(p) for p in parts.values())
    return (words, shapes, np.cumsum(np.concatenate(lengths))), np.concatenate(quality)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, dimensions: int = 96,
                      hidden: int = 24, seed: int = 7) -> QualityModel:
    """Fit on at most `sample_rows` labelled documents, chosen by a hash of their doc_id.

    `labels` has doc_id and quality (1 good, 0 bad). Rows without a label or
    doc_id, and rows that share a doc_id, are not used. The sample does not grow with the corpus. One task holds it
    and fits the model, so only the model reaches the driver. With one class or no labels, every score is the share of
    good labels (0.5 without any). Of the sample's words and of their shapes, the 20,000 most frequent that occur
    three times have vectors of their own.
    """

    def fit(batches):
        model = fit_sample(*hashed_sample(batches), dimensions, hidden, seed)
        release_memory()
        yield pa.record_batch([pa.array([pickle.dumps(model)])], names=["model"])

    sample = sampled_words(docs, labels.withColumn("quality", F.col("quality").cast("double")), sample_rows)
    fitted = sample.repartition(1).sortWithinPartitions("order").mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_sample(*hashed_sample([]), dimensions, hidden, seed)


def fit_sample(hashed: tuple[np.ndarray, ...], labels_: np.ndarray, dimensions: int, hidden: int, seed: int) -> QualityModel:
    """The model of a sample's hashed words and quality labels."""
    if len(set(labels_)) < 2:
        share = labels_.mean() if len(labels_) else 0.5
        odds = np.log((share + 1e-6) / (1 - share + 1e-6))
        return QualityModel(np.zeros(1, np.uint64), np.zeros((2, 1), np.float32), np.zeros(2), np.ones(2),
                            [np.zeros((2, 1)), np.zeros(1), np.zeros(1), np.array([odds])])
    known, vectors = context_vectors(hashed, dimensions, 3, 20_000, seed)
    pooled = pool(word_ids(hashed, known), vectors)
    release_memory()
    mean, scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    inputs = (pooled - mean) / scale
    held = np.arange(len(labels_)) % 5 == 0
    trial = train_network(inputs[~held], labels_[~held], hidden, 400, seed)
    temperature = best_temperature(forward(inputs[held], trial)[1], labels_[held])
    return QualityModel(known, vectors, mean, scale, trial, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document, from its whole text only.

    A null text counts as empty; it is scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for first, last in slices(batch.column(1)):
                yield pa.record_batch([batch.column(0)[first:last],
                                       pa.array(shared.value.score(batch.column(1)[first:last]), pa.float64())],
                                      names=["doc_id", "score"])
        release_memory()

    return texts_of(docs).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is at least `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).fill_null("")
            for first, last in slices(texts):
                yield batch[first:last].filter(pa.array(shared.value.score(texts[first:last]) >= least))
        release_memory()

    return docs.mapInArrow(keep, docs.schema)
