"""Text quality from raw bytes: a small convolutional network, trained and applied in numpy.

Filters of ``WIDTH`` bytes move over the whole document in steps of ``STEP``, so
neighbouring windows overlap.  Each filter keeps its strongest response in
every chunk of ``CHUNK`` windows (max-pooling); a document is the mean and the
maximum of its chunks' responses, combined by a logistic layer into one
probability.  As the filters read single bytes, a filter is a table of weights
by place and byte value, and applying it is a lookup.

Only the text is an input.  The network is fitted on the driver, on at most
``max_rows`` labelled documents of each class, chosen by a hash of their ids;
scoring covers every document and runs in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 8
STEP = 4
CHUNK = 64
FILTERS = 24
THRESHOLD = 0.3
MAX_ROWS = 1500
_PART = 512  # chunks scored at once


@dataclass
class Network:
    """Filter weights (place, byte value, filter), their bias, and the logistic layer over the pooled responses."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _chunks(text: bytes) -> np.ndarray:
    """The document's windows by chunk, each as the place of its first byte; the last chunk repeats its last window."""
    n = max(1, -(-(len(text) - WIDTH) // STEP) + 1)
    count = -(-n // CHUNK)
    return np.minimum(np.arange(count * CHUNK), n - 1).reshape(count, CHUNK) * STEP


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text + b"\0" * (WIDTH + STEP), dtype=np.uint8)


def _respond(net: Network, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Responses of all filters at the given windows."""
    out = np.take(net.filters[0], data[at], axis=0)
    for place in range(1, WIDTH):
        out += np.take(net.filters[place], data[at + place], axis=0)
    return out


def pooled(net: Network, text: bytes) -> np.ndarray:
    """Mean and maximum over all chunks of each filter's strongest response in a chunk."""
    data, chunks = _bytes(text), _chunks(text)
    total, most = np.zeros(FILTERS), np.zeros(FILTERS)
    for i in range(0, len(chunks), _PART):
        top = np.maximum(_respond(net, data, chunks[i : i + _PART]).max(axis=1) + net.bias, 0)
        total += top.sum(axis=0)
        most = np.maximum(most, top.max(axis=0))
    return np.concatenate([total / len(chunks), most])


def probability(net: Network, text: bytes) -> float:
    z = float(pooled(net, text) @ net.weights + net.offset)
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.step, self.moments = rate, 0, {}

    def update(self, name: str, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
        first, second = self.moments.get(name, (0.0, 0.0))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        self.moments[name] = first, second
        return value - self.rate * (first / (1 - 0.9**self.step)) / (np.sqrt(second / (1 - 0.99**self.step)) + 1e-8)


def fit(texts: list[bytes], labels: list[int], passes: int = 4, sampled_chunks: int = 6, seed: int = 7) -> Network:
    """Learn the filters by gradient descent on some chunks of each text at a time, then the last layer on whole texts."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.35, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 2 * FILTERS), 0.0
    )
    y = np.asarray(labels, dtype=float)
    if not 0 < y.sum() < len(y):
        net.weights[:], net.offset = 0.0, 6.0 if len(y) == 0 or y.all() else -6.0
        return net
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    data = [_bytes(t) for t in texts]
    adam = _Adam(0.01)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), 16):
            adam.step += 1
            slopes = {"filters": np.zeros_like(net.filters), "bias": np.zeros(FILTERS), "weights": np.zeros(2 * FILTERS), "offset": 0.0}
            batch = order[begin : begin + 16]
            for i in batch:
                chunks = _chunks(texts[i])
                if len(chunks) > sampled_chunks:
                    chunks = chunks[rng.choice(len(chunks), sampled_chunks, replace=False)]
                response = _respond(net, data[i], chunks)
                where = response.argmax(axis=1)
                top = np.maximum(np.take_along_axis(response, where[:, None], axis=1)[:, 0] + net.bias, 0)
                features = np.concatenate([top.mean(axis=0), top.max(axis=0)])
                error = weight[i] * (1 / (1 + np.exp(-np.clip(features @ net.weights + net.offset, -30, 30))) - y[i]) / len(batch)
                slopes["weights"] += error * features
                slopes["offset"] += error
                back = np.repeat(error * net.weights[None, :FILTERS] / len(chunks), len(chunks), axis=0)
                back[top.argmax(axis=0), np.arange(FILTERS)] += error * net.weights[FILTERS:]
                back *= top > 0
                slopes["bias"] += back.sum(axis=0)
                at = np.take_along_axis(chunks, where, axis=1)
                for place in range(WIDTH):
                    np.add.at(slopes["filters"][place], (data[i][at + place], np.arange(FILTERS)[None, :]), back)
            for name, slope in slopes.items():
                setattr(net, name, adam.update(name, getattr(net, name), slope))
            net.filters = net.filters.astype(np.float32)
    return _fit_last_layer(net, np.array([pooled(net, t) for t in texts]), y)


def _fit_last_layer(net: Network, features: np.ndarray, y: np.ndarray) -> Network:
    """Logistic regression by Newton's method, with a small ridge."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.hstack([(features - mean) / spread, np.ones((len(y), 1))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1.0
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    net.weights = w[:-1] / spread
    net.offset = float(w[-1] - mean @ net.weights)
    return net


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = MAX_ROWS) -> Network:
    """Fit the network on labelled documents.

    ``labels`` has doc_id and quality (0 or 1); rows with another or no label
    are ignored, as are labels without a document.  ``usable`` narrows the
    labels that may be learned from.  At most ``max_rows`` of each class are
    used, those with the smallest hash of their doc_id.  Without labels of both
    classes the network gives every text the only class seen, or else keeps all.
    """
    rows = labels.where("quality in (0, 1) and doc_id is not null")
    rows = (rows.where(usable) if usable is not None else rows).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = [rows.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for k in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # two times max_rows small rows at most
    found = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("text"), "quality").toArrow().sort_by("doc_id")
    )
    return fit([bytes(t) for t in found["text"].to_pylist()], found["quality"].to_pylist())


def score(documents: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (probability that the quality label is 1) and predicted (1 from ``threshold`` on) for each document.

    A null text is scored as an empty one.  Other columns are ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.array([probability(net, t.as_py()) for t in batch.column(1)], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(apply, "doc_id long, score double, predicted int")


def keep_good(documents: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores ``threshold`` or more; nothing is shuffled."""
    place = documents.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(place))
            yield batch.filter(pa.array([probability(net, t.encode()) >= threshold for t in texts], pa.bool_()))

    return documents.mapInArrow(apply, documents.schema)
