"""A bounded sample of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, the same ones on every run.

    Documents are drawn by a hash of doc_id from all labelled ones. Null
    labels are left out. The sample is small by its bound, so the documents
    are filtered where they are read.
    """
    drawn = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
