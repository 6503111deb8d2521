"""Text quality from a convolutional network over raw bytes, in numpy.

A text is cut into overlapping chunks that cover all of it.  Learned filters
slide over each chunk's embedded bytes, the strongest response of each filter
in the chunk goes through a small dense layer, and the mean of the chunks'
outputs gives the text's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventlog.llm import hashing

CHUNK, OVERLAP = 512, 64
#: Fills a chunk after the end of the text; no UTF-8 text holds this byte.
PAD = 255
SPAN, STRIDE, EMBEDDED, FILTERS, HIDDEN = 8, 4, 8, 64, 32
#: Training reads at most this many labelled texts, and of each this many chunks.
SAMPLE_TEXTS, SAMPLE_CHUNKS = 3000, 6


def chunks_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of a batch of texts as rows of bytes, and each one's text.
    An empty text has one chunk of padding."""
    sizes, step = np.diff(bounds), CHUNK - OVERLAP
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // step))
    text_of = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (bounds[text_of] + nth * step)[:, None] + np.arange(CHUNK)
    padded = np.append(data, np.uint8(PAD))
    return np.where(at < bounds[text_of + 1][:, None], padded[np.minimum(at, len(data))], np.uint8(PAD)), text_of


@dataclass
class ByteNetwork:
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"bytes": (256, EMBEDDED), "filters": (SPAN * EMBEDDED, FILTERS), "dense": (FILTERS, HIDDEN), "out": (HIDDEN, 1)}
        weights = {k: (draw(s) / np.sqrt(s[0] if k != "bytes" else 1)).astype(np.float32) for k, s in shapes.items()}
        return cls(weights | {"dense_bias": np.zeros(HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)})

    def _pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows of each chunk, each filter's strongest response, and where it is."""
        windows = np.lib.stride_tricks.sliding_window_view(chunks, SPAN, axis=1)[:, ::STRIDE]
        response = self.weights["bytes"][windows].reshape(-1, SPAN * EMBEDDED) @ self.weights["filters"]
        response = response.reshape(*windows.shape[:2], FILTERS)
        return windows, np.maximum(response.max(axis=1), 0), response

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        w, out = self.weights, [np.empty(0, np.float32)]
        for low in range(0, len(chunks), 64):
            pooled = self._pool(chunks[low : low + 64])[1]
            out.append((np.maximum(pooled @ w["dense"] + w["dense_bias"], 0) @ w["out"] + w["out_bias"])[:, 0])
        return np.concatenate(out)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        windows, pooled, response = self._pool(chunks)
        hidden = np.maximum(pooled @ w["dense"] + w["dense_bias"], 0)
        error = (1 / (1 + np.exp(-(hidden @ w["out"] + w["out_bias"]))) - labels[:, None]) / len(labels)
        to_hidden = (error @ w["out"].T) * (hidden > 0)
        to_pooled = (to_hidden @ w["dense"].T) * (pooled > 0)
        # Only the window of the strongest response moves a filter.
        best = np.take_along_axis(windows, response.argmax(axis=1)[:, :, None], axis=1)
        to_bytes = (to_pooled[:, :, None] * w["filters"].T).reshape(-1, EMBEDDED)
        return {
            "filters": np.einsum("nf,nfd->df", to_pooled, w["bytes"][best].reshape(*best.shape[:2], -1)),
            "bytes": np.stack([np.bincount(best.ravel(), to_bytes[:, k], 256) for k in range(EMBEDDED)], axis=1),
            "dense": pooled.T @ to_hidden, "dense_bias": to_hidden.sum(axis=0),
            "out": hidden.T @ error, "out_bias": error.sum(axis=0),
        }

    def fit(self, chunks: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 3e-3, seed: int = 0) -> ByteNetwork:
        """Adam over shuffled batches."""
        order = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(order.permutation(len(chunks)), max(1, len(chunks) // 64)):
                step += 1
                for k, g in self.gradients(chunks[rows], labels[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def train_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality") -> ByteNetwork:
    """Fit a network on a sample of at most :data:`SAMPLE_TEXTS` labelled texts.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows where either
    is null are left out.  Without labelled texts the network is untrained.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).cast("double").alias("label")).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                rows, text_of = chunks_of(*hashing.text_buffer(part.column("text")))
                begins = np.searchsorted(text_of, np.arange(len(part) + 1))
                some = np.unique(np.linspace(begins[:-1], begins[1:] - 1, SAMPLE_CHUNKS).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows[some]]), part.column("label").take(pa.array(text_of[some]))], ["chunk", "label"])

    sample = texts.mapInArrow(cut, "chunk binary, label double").limit(SAMPLE_TEXTS * SAMPLE_CHUNKS).toArrow()
    if not len(sample):
        return ByteNetwork.untrained()
    chunks = np.frombuffer(b"".join(sample["chunk"].to_pylist()), np.uint8).reshape(-1, CHUNK)
    chunks, order = np.unique(chunks, axis=0, return_index=True)  # in an order that no schedule changes
    return ByteNetwork.untrained().fit(chunks, sample["label"].to_numpy()[order].astype(np.float32))


def score_texts(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 for the whole text.

    Null is scored as the empty text.  A column ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = type(docs.schema)([*docs.schema.fields]).add("score", DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, "text"):
                rows, text_of = chunks_of(*hashing.text_buffer(part.column("text")))
                mean = np.bincount(text_of, network.logits(rows)) / np.bincount(text_of)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-mean)))], [*part.schema.names, "score"])

    return docs.mapInArrow(run, schema)
