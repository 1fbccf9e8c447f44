"""Document quality by a regularised quadratic discriminant.

Each document becomes a short vector of statistics of its whole text: shares
of kinds of characters, word lengths, repeated words and size, log-transformed so that they
spread about evenly. Good and bad documents get a normal distribution each,
whose covariance is shrunk towards its diagonal. The score compares the two
log-densities: Mahalanobis distances by cached Cholesky factors, plus the
logarithms of the determinants and of the class shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.arrow_text import byte_view, slices, word_hashes
from callscope.llm.labelled import labelled_sample

SAMPLE_ROWS = 20_000
SHRINKAGE = 0.05
_FLOOR = 1e-3

# Kinds of bytes whose shares describe a text; bytes over 127 belong to letters outside ASCII.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", "\n", ".,;:?'\"-()", "!",
          "|", "#$%&*+/<=>@[\\]^_`{}~"]
# Shares in ordinary prose. Each text counts as if this many characters of such prose came with it, so that
# a few unusual characters do not decide about a very short text.
_USUAL = np.array([0.76, 0.03, 0.01, 0.15, 0.01, 0.03, 0.001, 0.001, 0.001, 0.007])
_USUAL_CHARS = 50
_KIND_OF = np.full(256, len(_KINDS), np.uint8)
for _k, _letters in enumerate(_KINDS):
    _KIND_OF[list(_letters.encode())] = _k
STATISTICS = len(_KINDS) + 4


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null and empty texts get the row of an empty text."""
    data, offsets = byte_view(column)
    kinds = len(_KINDS) + 1
    counts, words, repeats = np.zeros((len(column), kinds)), np.zeros(len(column)), np.zeros(len(column))
    for first, last in slices(offsets):
        part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        row = np.repeat(np.arange(last - first), np.diff(own))
        counts[first:last] = np.bincount(row * kinds + _KIND_OF[part], minlength=(last - first) * kinds
                                         ).reshape(-1, kinds)
        hashes, bounds = word_hashes(part, own)
        words[first:last] = np.diff(bounds)
        same = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        repeats[first:last] = np.diff(np.searchsorted(same, bounds))
    size = counts.sum(axis=1)
    shares = np.log((counts + _USUAL_CHARS * _USUAL) / (size + _USUAL_CHARS)[:, None] + _FLOOR)
    length = np.log((size + _USUAL_CHARS) / (words + _USUAL_CHARS / 6))
    return np.column_stack([shares, length, np.log((repeats + 0.1) / (words + 10)), np.log1p(words)])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal distributions with cached Cholesky factors."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """Fit both classes; a class without rows takes the mean and covariance of all rows."""
        means, factors, offsets = [], [], []
        for value in (False, True):
            own = rows[good == value]
            share = (len(own) + 1) / (len(rows) + 2)
            own = own if len(own) > 1 else rows
            center = own.mean(axis=0) if len(own) else np.zeros(STATISTICS)
            covariance = np.cov(own, rowvar=False) if len(own) > 1 else np.eye(STATISTICS)
            spread = np.diag(covariance) + 1e-2
            covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(spread) + 1e-3 * np.eye(STATISTICS)
            factor = np.linalg.cholesky(covariance)
            means.append(center)
            factors.append(np.linalg.inv(factor))
            offsets.append(np.log(share) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(factors), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        bad, good = (offset - ((rows - mean) @ factor.T * ((rows - mean) @ factor.T)).sum(axis=1) / 2
                     for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> QuadraticDiscriminant:
    """Fit on at most ``sample_rows`` labelled documents (doc_id, ``label`` 1 for good and 0 for bad)."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(text_statistics(batch.column(0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["row", "label"])

    sample = labelled_sample(docs, labels, label, sample_rows).select("text", F.col("label").cast("long"))
    found = sample.mapInArrow(measure, "row array<double>, label long").toPandas()
    rows = np.array(found["row"].tolist(), float).reshape(-1, STATISTICS)
    return QuadraticDiscriminant.fit(rows, found["label"].to_numpy() == 1)


def quality_scores(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """(doc_id, score) of every whole text; score is the probability of good quality.

    Null and empty texts are scored as empty texts. Other columns are ignored;
    repeated rows give repeated results, an empty table an empty one.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(text_statistics(batch.column(1))))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QuadraticDiscriminant, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    text = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(text))) >= least))

    return docs.mapInArrow(keep, docs.schema)
