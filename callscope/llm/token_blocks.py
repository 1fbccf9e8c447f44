"""Token ids of a corpus as range-coded block files.

The files are Parquet tables with one row for each block of whole documents:

=============  =====================================================================
shard, block   place of the block: shards and the blocks in them follow doc_id order
start          ids of all documents before the block, over the whole corpus
doc_ids        documents of the block, in order
lengths        number of ids of each, end id included
payload        the ids, coded with the table of frequencies shared by all blocks
checksum       crc32 of the payload
=============  =====================================================================

``start``, ``doc_ids`` and ``lengths`` are the checkpoints: any block can be
decoded alone and in parallel, and any document or position found without
decoding what precedes it. The frequency table lies beside the blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.piece_encoder import encoder
from callscope.llm.range_coder import FrequencyTable, decode_blocks, encode_blocks
from callscope.runtime import join_path, new_work_dir

BLOCK_IDS = 1 << 16
BLOCKS_AT_ONCE = 32

_PLAIN = "shard int, block long, place long, doc_ids array<long>, lengths array<long>, ids binary, counts binary"
_CODED = "shard int, block long, start long, doc_ids array<long>, lengths array<long>, payload binary, checksum long"


def _plain_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of about ``BLOCK_IDS`` uncoded ids in ascending doc_id order; documents stay whole.

    ``place`` counts the ids of the shard before the block. One more row ends
    each shard: its place is the size of the shard, and it counts the shard's ids.
    """
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        ids, lengths, parts, size, block, place, counts = [], [], [], 0, 0, 0, np.zeros(0, np.int64)

        def row(body: bytes | None, counted: bytes | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int64()), pa.array([place], pa.int64()),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([body], pa.binary()), pa.array([counted], pa.binary())],
                ["shard", "block", "place", "doc_ids", "lengths", "ids", "counts"])

        def counted(body: bytes) -> np.ndarray:
            found = np.bincount(np.frombuffer(body, "<u4"), minlength=len(counts))
            found[:len(counts)] += counts
            return found

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                part = encode(text.as_py() or "") + end
                ids.append(doc_id.as_py())
                lengths.append(len(part) // 4)
                parts.append(part)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    body = b"".join(parts)
                    yield row(body, None)
                    counts, place, block = counted(body), place + size, block + 1
                    ids, lengths, parts, size = [], [], [], 0
        if ids:
            body = b"".join(parts)
            yield row(body, None)
            counts, place, block = counted(body), place + size, block + 1
        ids, lengths = [], []
        yield row(None, counts.astype("<i8").tobytes())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(build, _PLAIN)


def _id_counts(shards: DataFrame) -> DataFrame:
    """(id, n) over all documents from the last rows of the shards."""
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                counts = np.frombuffer(counts.as_py(), "<i8")
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["id", "n"])

    return shards.select("counts").mapInArrow(unpack, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _frequency_table(counts: DataFrame) -> FrequencyTable:
    """The shared table; it has one entry for each id of the vocabulary, whatever the size of the corpus."""
    found = counts.toPandas()
    table = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    table[found["id"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return FrequencyTable(table)


def _grouped(batches: Iterable[pa.RecordBatch], size: int = BLOCKS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), size):
            yield batch.slice(first, size)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode all whole texts and write them as block files under ``path``, which must not exist yet.

    ``docs`` needs doc_id and text. ``end_id`` ends every document; null and
    empty texts hold only that id. Other columns are ignored. An empty table
    gives files without blocks. The uncoded ids lie in the shared checkpoint
    folder in between, so a lost executor only repeats its own blocks.
    """
    spark = docs.sparkSession
    staged = new_work_dir(spark, "token-ids")
    _plain_blocks(docs, tokenizer_path, end_id).write.option("compression", "zstd").parquet(staged)
    plain = spark.read.schema(_PLAIN).parquet(staged)
    shards = plain.where("counts is not null")
    _id_counts(shards).coalesce(1).write.parquet(join_path(path, "frequencies"))
    table = _frequency_table(spark.read.schema("id long, n long").parquet(join_path(path, "frequencies")))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _grouped(batches):
            coded = encode_blocks([np.frombuffer(ids.as_py(), "<u4") for ids in batch.column(5)], table)
            sums = pa.array([zlib.crc32(one) for one in coded], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(coded, pa.binary()), sums],
                                             ["shard", "block", "start", "doc_ids", "lengths", "payload", "checksum"])

    # One short row for each shard, however many documents it has; the blocks themselves stay where they are.
    before = (F.sum("place").over(Window.orderBy("shard")) - F.col("place")).alias("before")
    (plain.where("counts is null").join(F.broadcast(shards.select("shard", before)), "shard")
     .select("shard", "block", (F.col("before") + F.col("place")).alias("start"), "doc_ids", "lengths", "ids")
     .mapInArrow(code, _CODED).write.option("compression", "none").parquet(join_path(path, "blocks")))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Decode block files into one row per document: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it, ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers, end id included.
    A payload that does not fit its checksum fails the read.
    """
    table = _frequency_table(spark.read.schema("id long, n long").parquet(join_path(path, "frequencies")))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _grouped(batches):
            starts, docs, lengths, payloads, sums = (column.to_pylist() for column in batch.columns)
            if [zlib.crc32(one) for one in payloads] != sums:
                raise ValueError("a token block does not fit its checksum")
            found = decode_blocks(payloads, [sum(own) for own in lengths], table)
            for start, names, own, ids in zip(starts, docs, lengths, found, strict=True):
                ends = np.cumsum(own)
                body = ids.astype("<u4").tobytes()
                parts = [body[4 * (end - size):4 * end] for end, size in zip(ends.tolist(), own, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + ends - own, pa.int64()), pa.array(own, pa.int64()),
                     pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(_CODED).parquet(join_path(path, "blocks"))
    return (blocks.select("start", "doc_ids", "lengths", "payload", "checksum")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
