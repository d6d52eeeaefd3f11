"""Text quality by supervised subword embeddings.

A document is the average of the vectors of its hashed words and character
trigrams; a softmax over that average gives the label. Vectors and output weights
are learned together by stochastic gradient descent on a bounded sample. As the
output is linear in the average, each hashed n-gram scores as one number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.letters import bucket, code_points, combined
from zonecast.llm.texts import bounded_slices, map_texts

BITS = 16
SLICE_BYTES = 2 << 20
SAMPLE_ROWS = 3_000
_REPEAT = np.uint32(7)


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, text of each) for trigrams, then for words.

    A word that repeats the one before it counts as a repeat mark, whatever it is.
    """
    points, starts = code_points(texts)
    size = len(points)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.append(starts, size)))
    if size > 2:
        grams = combined(combined(combined(np.uint32(2), points[:-2]), points[1:-1]), points[2:])
        inside = text[:-2] == text[2:]
        yield bucket(grams, BITS)[inside], text[:-2][inside]
    visible = (points != 32) & ((points < 9) | (points > 13))
    at = np.flatnonzero(visible)
    if len(at):
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        place = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
        powers = np.array([pow(0x01000193, i, 1 << 32) for i in range(64)], np.uint32)
        words = np.add.reduceat(points[at] * powers[place % 64], first, dtype=np.uint32)
        owner = text[at[first]]
        again = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])])
        yield bucket(combined(np.uint32(3), np.where(again, _REPEAT, words)), BITS) + (1 << BITS), owner


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, size: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 42
) -> np.ndarray:
    """Learn the score of every hashed n-gram, and last the bias.

    ``labels`` has doc_id and label (0 or 1). At most ``sample_rows`` labelled rows
    are used, chosen by a hash of doc_id, so the driver holds a bounded sample.
    Without labelled rows every score is 0.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                found = []
                features = list(_features(texts))
                for i in range(len(texts)):
                    own = [b[slice(*np.searchsorted(t, [i, i + 1]))] for b, t in features]
                    buckets, counts = np.unique(np.concatenate(own), return_counts=True) if own else (np.zeros(0), np.zeros(0))
                    found.append((buckets.astype("<i4").tobytes(), counts.astype("<f4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.binary())],
                    ["doc_id", "label", "buckets", "counts"],
                )

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(count, "doc_id long, label int, buckets binary, counts binary")
    sample = [(r.label, np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.counts, "<f4")) for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    sample = [(label, buckets, counts / counts.sum()) for label, buckets, counts in sample if len(buckets)]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (2 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(sample), 0
    for _ in range(epochs):
        for i in rng.permutation(len(sample)):
            label, buckets, shares = sample[i]
            hidden = shares @ vectors[buckets]
            logits = output @ hidden + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            inner = output.T @ error
            output -= step * np.outer(error, hidden)
            bias -= step * error
            vectors[buckets] -= (step * len(buckets) ** 0.5) * shares[:, None] * inner
            done += 1
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Chance of label 1 for every whole text: doc_id and score.

    A null or empty text has no n-grams and gets the score of the bias alone.
    """
    weights, bias = model[:-1], float(model[-1])

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in part.column("text").to_pylist()]
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, text in _features(texts):
            total += np.bincount(text, weights[buckets], len(texts))
            count += np.bincount(text, minlength=len(texts))
        score = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, score double", limit=SLICE_BYTES)
