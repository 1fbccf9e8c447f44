"""Bottom-k fingerprints of documents.

A fingerprint keeps the k smallest hashes of a document's distinct word
shingles. Fingerprints of parts merge into the fingerprint of the whole, so a
corpus, a source or a split document can be summed up in any order. Two
fingerprints estimate resemblance, containment and distinct shingle counts
with a standard error of about ``1 / sqrt(k)``; documents with fewer than k
shingles are compared exactly.

A fingerprint is a text: the base64 form of the sorted 64-bit hashes, led by k.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.llm.arrow_text import column_shingles, distinct

SIZE = 128


def encode(hashes: np.ndarray, size: int = SIZE) -> str:
    """The fingerprint text of sorted distinct hashes."""
    return f"{size}:" + base64.b64encode(hashes[:size].astype(">u8").tobytes()).decode()


def decode(fingerprint: str) -> tuple[int, np.ndarray]:
    """(k, sorted hashes) of a fingerprint text."""
    size, _, body = fingerprint.partition(":")
    return int(size), np.frombuffer(base64.b64decode(body), ">u8").astype(np.uint64)


def merge(fingerprints: Iterable[str]) -> str:
    """The fingerprint of the union of what the given ones describe."""
    size, hashes = SIZE, np.zeros(0, np.uint64)
    for k, (own, more) in enumerate(map(decode, fingerprints)):
        size = min(size, own) if k else own
        hashes = distinct(np.concatenate([hashes, more]))[:size]
    return encode(hashes, size)


def distinct_shingles(fingerprint: str) -> float:
    """Estimated number of distinct shingles; exact below k."""
    size, hashes = decode(fingerprint)
    return float(len(hashes)) if len(hashes) < size else (size - 1) / ((float(hashes[size - 1]) + 1) / 2.0**64)


def resemblance(a: str, b: str) -> float:
    """Estimated Jaccard likeness of two shingle sets; two empty sets are alike."""
    if a == b:
        return 1.0
    (size_a, left), (size_b, right) = decode(a), decode(b)
    size = min(size_a, size_b)
    both = np.sort(np.concatenate([left, right]))
    twice = both[1:] == both[:-1]
    joint = both[np.concatenate([[True], ~twice])][:size]
    return float(np.count_nonzero(both[1:][twice] <= joint[-1])) / len(joint)


def containment(a: str, b: str) -> float:
    """Estimated share of the first set that the second one holds; 1 for an empty first set."""
    whole, likeness = distinct_shingles(a), resemblance(a, b)
    if not whole:
        return 1.0
    return min(1.0, likeness * (whole + distinct_shingles(b)) / (1 + likeness) / whole)


def _on_pairs(measure):
    def apply(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else measure(x, y) for x, y in zip(a, b, strict=True)],
                         dtype="float64")
    return F.pandas_udf(apply, "double")


def resemblance_of(a: Column | str, b: Column | str) -> Column:
    """``resemblance`` of two fingerprint columns."""
    return _on_pairs(resemblance)(a, b)


def containment_of(a: Column | str, b: Column | str) -> Column:
    """``containment`` of two fingerprint columns."""
    return _on_pairs(containment)(a, b)


def add_fingerprints(docs: DataFrame, columns: dict[str, str], size: int = SIZE, words: int = 5) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` maps a text column to the name of its fingerprint column; the
    other columns pass through. Whole texts count. Null and blank texts have
    an empty fingerprint, equal texts have equal ones, and a text with fewer
    than ``words`` words has one shingle. An empty table gives an empty table.
    """
    kept = [name for name in docs.columns if name not in columns]
    schema = T.StructType([docs.schema[name] for name in kept]
                          + [T.StructField(name, T.StringType()) for name in columns.values()])
    first = len(kept)

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([encode(grams, size) for grams in column_shingles(batch.column(first + k), words)],
                             pa.string()) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in range(first)] + made, names=schema.names)

    return docs.select(*kept, *columns).mapInArrow(fingerprint, schema)


def merged_fingerprints(fingerprints: DataFrame, keys: list[str], column: str = "fingerprint") -> DataFrame:
    """One merged fingerprint for each group, such as a source or the parts of one document.

    Each task first merges what it has read, so at most one row for each task
    and group is shuffled, whatever the size of a group. Null fingerprints are
    left out.
    """
    schema = T.StructType([*(fingerprints.schema[key] for key in keys), T.StructField(column, T.StringType())])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        so_far: dict[tuple, str] = {}
        for batch in batches:
            for *group, one in batch.itertuples(index=False):
                group = tuple(None if pd.isna(value) else value for value in group)
                so_far[group] = merge([so_far[group], one]) if group in so_far else one
        yield pd.DataFrame([[*group, one] for group, one in so_far.items()], columns=schema.names)

    partial = fingerprints.where(F.col(column).isNotNull()).select(*keys, column).mapInPandas(fold, schema)
    return partial.repartition(*keys).mapInPandas(fold, schema) if keys else partial.coalesce(1).mapInPandas(fold, schema)
