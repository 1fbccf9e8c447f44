"""Where jobs keep their tables, checkpoints and documents.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so
every executor and a restarted driver see the same files. Only a session with a
local master may do without: it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="callscope-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return _join(root, "callscope", f"{label}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def join_path(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    return _join(root, *parts)


def write_and_read(df, label: str):
    """Write an intermediate table to the shared folder and read it back.

    The planner then knows its real size, later steps do not compute it again,
    and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
