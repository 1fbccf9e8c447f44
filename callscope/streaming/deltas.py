"""Per-micro-batch delta folders with compaction into versioned base snapshots.

A stream's ``foreachBatch`` writes its batch's partial sums to
``deltas/batch=<id>`` with overwrite, so a replayed batch replaces itself.
The current table is the latest compacted base plus the deltas written after
it; compaction folds the committed deltas into a new base named by the last
batch it includes. Deltas are never deleted; reads skip folded ones by
pruning on the batch folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callscope.runtime import join_path
from callscope.sources.store import VersionedTable, list_children, path_exists


class BatchDeltas:
    """Additive per-batch deltas keyed by ``keys`` with summable ``measures``.

    Several tables of one stream differ by ``name``. With ``partition_by``, a
    key, readers that filter on it skip the other folders. ``schema`` lets a
    table be read before it has rows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], measures: list[str],
                 name: str = "", partition_by: str | None = None, schema: StructType | None = None):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.measures = measures
        self.name = name
        self.partition_by = [partition_by] if partition_by else []
        self.schema = schema

    @property
    def _deltas_root(self) -> str:
        return join_path(self.root, f"{self.name}deltas")

    @property
    def base(self) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.root, f"{self.name}base"), self.schema, self.partition_by)

    def path(self, batch_id: int) -> str:
        return join_path(self._deltas_root, f"batch={batch_id:012d}")

    def write(self, delta: DataFrame, batch_id: int) -> None:
        delta.write.mode("overwrite").partitionBy(*self.partition_by).parquet(self.path(batch_id))

    def _deltas(self, after: int | None, upto: int | None) -> DataFrame | None:
        if not path_exists(self.spark, self._deltas_root):
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(StructType([*self.schema, StructField("batch", LongType())]))
        deltas = reader.parquet(self._deltas_root)
        if after is not None:
            deltas = deltas.where(F.col("batch") > after)
        if upto is not None:
            deltas = deltas.where(F.col("batch") <= upto)
        return deltas.drop("batch")

    def committed(self) -> int | None:
        """The last batch that the stream's checkpoint records as done; None before the first."""
        names = list_children(self.spark, join_path(self.root, "checkpoint", "commits"))
        return max((int(name) for name in names if name.isdigit()), default=None)

    def rows(self, upto: int | None = None) -> DataFrame:
        """Unsummed rows: the latest base and the deltas after it (up to ``upto``)."""
        version = self.base.latest()
        after = int(version) if version is not None else None
        parts = [p for p in (self.base.read(version) if version else None,
                             self._deltas(after, upto)) if p is not None]
        if not parts:
            raise FileNotFoundError(f"nothing written under {self.root}")
        cols = [*self.keys, *self.measures]
        return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])

    def summed(self, upto: int | None = None) -> DataFrame:
        return self.rows(upto).groupBy(*self.keys).agg(
            *[F.sum(m).alias(m) for m in self.measures])

    def compact(self) -> str | None:
        """Fold committed deltas into a new base; returns its version (None if nothing).

        A batch that is still being written, or will be replayed after a stop,
        stays a delta of its own.
        """
        if not path_exists(self.spark, self._deltas_root):
            return None
        batches = [int(n.split("=", 1)[1]) for n in list_children(self.spark, self._deltas_root)
                   if n.startswith("batch=")]
        current = self.base.latest()
        done = self.committed()
        newest = max((batch for batch in batches if done is not None and batch <= done), default=None)
        if newest is None or (current is not None and newest <= int(current)):
            return current
        version = f"{newest:012d}"
        self.base.write(self.summed(upto=newest), version)
        return version
