"""Text quality by a convolutional network over bytes, in numpy.

A text is cut into overlapping chunks that cover all of it. In each chunk,
learned filters slide over the bytes and keep their largest answer; a small
layer turns these into the chunk's features; the largest of each feature over
all chunks, and its mean, give one probability. The filters' small answers
tell too: a chunk that repeats itself sets off few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.session import ship_package

CHUNK = 256
STRIDE = 192
FILTER_BYTES = 5
EMBEDDING = 8
FILTERS = 32
FEATURES = 16
SAMPLE_ROWS = 3000  # labelled texts that the network is fitted on, at most
SAMPLE_CHUNKS = 24  # of each of them in one step, drawn anew each time
STEPS = 600
BATCH_TEXTS = 32
BATCH_CHUNKS = 1024


@dataclass
class Network:
    embedding: np.ndarray  # byte, component
    filters: np.ndarray  # component of a window, filter
    bias: np.ndarray
    hidden: np.ndarray  # filter, feature
    hidden_bias: np.ndarray
    out: np.ndarray  # largest and mean features
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        normal = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
        embedding = rng.normal(0, 0.5, (257, EMBEDDING)).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        return cls(embedding, normal(FILTER_BYTES * EMBEDDING, FILTERS), zeros(FILTERS), normal(FILTERS, FEATURES), zeros(FEATURES), normal(2 * FEATURES, 1)[:, 0], zeros(1))

    def parts(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def chunks(text: bytes) -> np.ndarray:
    """The chunks of a text, one a row; 256 fills up the last one, and all of an empty text's."""
    n = max(1, -(-(len(text) - (CHUNK - STRIDE)) // STRIDE))
    data = np.full((n - 1) * STRIDE + CHUNK, 256, np.int16)
    data[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STRIDE]


def _filtered(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest answer in each chunk, and where it is."""
    spread = net.embedding[data]
    width = CHUNK - FILTER_BYTES + 1
    windows = np.lib.stride_tricks.sliding_window_view(spread.reshape(len(data), -1), FILTER_BYTES * EMBEDDING, axis=1)[:, ::EMBEDDING]
    answers = (windows.reshape(-1, FILTER_BYTES * EMBEDDING) @ net.filters).reshape(len(data), width, FILTERS)
    return answers.max(1) + net.bias, answers


def _features(net: Network, data: np.ndarray) -> np.ndarray:
    out = []
    for at in range(0, len(data), 64):
        top, _ = _filtered(net, data[at : at + 64])
        out.append(np.maximum(np.maximum(top, 0) @ net.hidden + net.hidden_bias, 0))
    return np.concatenate(out)


def score(net: Network, texts: list[str | None]) -> np.ndarray:
    """The probability that each whole text is of good quality."""
    out = np.empty(len(texts))
    held: list[np.ndarray] = []
    first = 0

    def flush(end: int) -> None:
        features = _features(net, np.concatenate(held))
        starts = np.cumsum([0, *(len(c) for c in held[:-1])])
        sizes = np.array([len(c) for c in held])[:, None]
        pooled = np.hstack([np.maximum.reduceat(features, starts), np.add.reduceat(features, starts) / sizes])
        out[first:end] = 1 / (1 + np.exp(-np.clip(pooled @ net.out + net.out_bias, -30, 30)))

    size = 0
    for i, text in enumerate(texts):
        held.append(chunks((text or "").encode("utf-8", "surrogatepass")))
        size += len(held[-1])
        if size >= BATCH_CHUNKS:
            flush(i + 1)
            held, first, size = [], i + 1, 0
    if held:
        flush(len(texts))
    return out


def _gradients(net: Network, data: np.ndarray, starts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Of the weighted log loss. Largest values pass it on only to where they stand."""
    top, answers = _filtered(net, data)
    at = answers.argmax(1)
    active = np.maximum(top, 0)
    features = np.maximum(active @ net.hidden + net.hidden_bias, 0)
    sizes = np.diff(np.append(starts, len(data)))
    text = np.repeat(np.arange(len(starts)), sizes)
    largest = np.maximum.reduceat(features, starts)
    pooled = np.hstack([largest, np.add.reduceat(features, starts) / sizes[:, None]])
    p = 1 / (1 + np.exp(-np.clip(pooled @ net.out + net.out_bias, -30, 30)))
    error = ((p - labels) * weights / weights.sum()).astype(np.float32)
    back = np.outer(error, net.out)
    is_largest = features == largest[text]
    d_features = back[text, :FEATURES] * is_largest + back[text, FEATURES:] / sizes[text][:, None]
    d_features = d_features * (features > 0)
    d_top = (d_features @ net.hidden.T) * (top > 0)
    rows = np.arange(len(data))[:, None, None]
    seen = data[rows, at[:, :, None] + np.arange(FILTER_BYTES)]  # chunk, filter, byte
    inputs = net.embedding[seen].reshape(len(data), FILTERS, -1)
    d_filters = np.einsum("cfw,cf->wf", inputs, d_top)
    d_inputs = (net.filters.T[None] * d_top[:, :, None]).reshape(-1, EMBEDDING)
    d_embedding = np.column_stack([np.bincount(seen.ravel(), d_inputs[:, e], 257) for e in range(EMBEDDING)])
    return [d_embedding, d_filters, d_top.sum(0), active.T @ d_features, d_features.sum(0), pooled.T @ error, error.sum(keepdims=True)]


def fit(texts: list[str | None], labels: np.ndarray, seed: int = 1, steps: int = STEPS) -> Network:
    """Fit a network by Adam; both labels weigh the same. Without both labels it gives even odds."""
    rng = np.random.default_rng(seed)
    net = Network.fresh(rng)
    if len(set(labels.tolist())) < 2:
        net.out[:] = 0
        return net
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    cut = [chunks((t or "").encode("utf-8", "surrogatepass")) for t in texts]
    first, second, step = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()], 0
    while step < steps:
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH_TEXTS):
            rows = order[at : at + BATCH_TEXTS]
            drawn = [cut[i] if len(cut[i]) <= SAMPLE_CHUNKS else cut[i][rng.choice(len(cut[i]), SAMPLE_CHUNKS, False)] for i in rows]
            starts = np.cumsum([0, *(len(c) for c in drawn[:-1])])
            found = _gradients(net, np.concatenate(drawn), starts, labels[rows], weights[rows])
            step += 1
            rate = 0.004 * max(0.02, 1 - step / steps)
            for p, g, m, v in zip(net.parts(), found, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, allowed: Column, rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """At most ``rows`` labelled texts (text, quality), drawn by a hash of their ids; ``allowed`` says which labels count."""
    known = labels.where(allowed & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").limit(rows).toPandas()


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document or so, by a checksum of its id; their labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def add_score(docs: DataFrame, net: Network, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality, from the whole text alone.

    A null text counts as an empty one, which has a score like any other.
    Rows and other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score(shared.value, texts.tolist()))

    return docs.withColumn(name, of(F.col(text_col)))


def fitted(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted on a sample of the labelled documents that are not held out."""
    sample = labelled_sample(docs, labels, ~is_held_out())
    return fit(sample["text"].tolist(), sample["quality"].to_numpy())
