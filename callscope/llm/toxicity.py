"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the distinct n-grams of its lower-cased bytes,
hashed into a fixed number of buckets. Each bucket is scaled by the logarithm
of how much likelier it is in toxic than in other documents, then a logistic
regression weighs the scaled buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrow_text import byte_view, distinct
from callscope.llm.labelled import labelled_sample

SAMPLE_ROWS = 5_000
BUCKET_BITS = 18
LENGTHS = (3, 4, 5)
_FACTOR = np.uint32(0x9E3779B1)
_LETTER = np.arange(256, dtype=np.uint32) + 1
_LETTER[65:91] += 32
_LETTER[[9, 10, 11, 12, 13]] = _LETTER[32]


def gram_buckets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's n-grams; a text counts with a space on either side."""
    data, offsets = byte_view(column)
    edge = _LETTER[[32]]
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        letters = np.concatenate([edge, _LETTER[data[begin:end]], edge])
        rolled, found = letters, []
        for length in range(2, LENGTHS[-1] + 1):
            rolled = rolled[:-1] * _FACTOR + letters[length - 1:]
            if length in LENGTHS:
                found.append(((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS))
            if len(rolled) < 2:
                break
        yield distinct(np.concatenate(found)) if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class NaiveBayesLogistic:
    """Weight of each bucket, its log-count ratio included, and the bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], toxic: np.ndarray, passes: int = 6, rate: float = 0.05,
            decay: float = 1e-5) -> NaiveBayesLogistic:
        """Fit by passes of adaptive gradient steps in a fixed random order."""
        rows = [row.astype(np.intp) for row in rows]
        counts = np.ones((2, 1 << BUCKET_BITS))
        for row, label in zip(rows, toxic.astype(int), strict=True):
            counts[label][row] += 1
        ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        weights, steps = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-6)
        bias, bias_steps, draw = 0.0, 1e-6, np.random.default_rng(0)
        for _ in range(passes):
            for k in draw.permutation(len(rows)):
                row = rows[k]
                scaled = ratio[row]
                error = _likelihood(float((weights[row] * scaled).sum()) + bias) - toxic[k]
                slope = error * scaled + decay * weights[row]
                steps[row] += slope * slope
                weights[row] -= rate * slope / np.sqrt(steps[row])
                bias_steps += error * error
                bias -= 2 * rate * error / bias_steps**0.5
        return cls((weights * ratio).astype(np.float32), bias)

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity for each text."""
        return _likelihood(np.array([self.weights[row].sum(dtype=float) for row in gram_buckets(column)]) + self.bias)


def _likelihood(value):
    return 1 / (1 + np.exp(-np.clip(value, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> NaiveBayesLogistic:
    """Fit on at most ``sample_rows`` labelled documents (doc_id, ``label`` 1 for toxic and 0 for others)."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype("<u4").tobytes() for row in gram_buckets(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["row", "label"])

    sample = labelled_sample(docs, labels, label, sample_rows).select("text", F.col("label").cast("long"))
    found = sample.mapInArrow(measure, "row binary, label long").toPandas()
    rows = [np.frombuffer(row, "<u4") for row in found["row"]]
    return NaiveBayesLogistic.fit(rows, found["label"].to_numpy(np.int64))


def toxicity_scores(docs: DataFrame, model: NaiveBayesLogistic) -> DataFrame:
    """(doc_id, score) of every whole text; score is the probability that it is toxic.

    Null and empty texts are scored as empty texts. Other columns are ignored;
    repeated rows give repeated results, an empty table an empty one.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
