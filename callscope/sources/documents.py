"""Report documents: one-row DataFrames written as a single JSON file."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_document(doc: DataFrame, path: str, keep_nulls: bool = False) -> None:
    """Write a one-row document as one JSON file in folder ``path``.

    ``keep_nulls`` writes null fields explicitly instead of omitting them.
    """
    (doc.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", str(not keep_nulls).lower())
     .json(path))


def read_json_document(doc_schema_df: DataFrame, path: str) -> DataFrame:
    """Read a written document back with the schema of ``doc_schema_df``."""
    spark = doc_schema_df.sparkSession
    return spark.read.schema(doc_schema_df.schema).json(path)
