"""Readers for the platform's tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callscope.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its explicit schema.

    ``fmt="json"`` reads exported JSON lines from ``<name>.json``; a JSON
    object or number in a text field (``{"$date": ...}``, ``12.7``) keeps its
    JSON text, which the parsers then handle.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(table_path(base_dir, name))
    return reader.format(fmt).load(os.path.join(base_dir, f"{name}.{fmt}"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its explicit schema.

    A table kept as a folder is streamed as new files land in it; a table
    kept as one file is streamed from its folder, filtered to that file name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)
