"""Phrases whose words stand together more often than chance would have it.

Counting every phrase of a large corpus by its text would shuffle mostly phrases
that occur once. So counting has two passes over chunks of text:

1. Each chunk deals the hashes of its phrases, as small sorted arrays, to parts
   of the hash range. Each part adds up its own range and tells every chunk
   which of its hashes are frequent. Different phrases can share a hash, which
   only lets a rare phrase through; no frequent one is ever lost.
2. Each chunk counts those phrases by their words, exactly, and Spark sums the
   counts by phrase.

No task holds more than one chunk or one part, and both keep their size as the
corpus grows.

The counts are then read as sorted streams, once in the order of their first
words and once in the order of their last words. Merging each stream with that
of the shorter phrases gives the counts of both sides of every cut, and those of
the longer phrases that a phrase is part of.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.arrow_text import mix
from callscope.runtime import write_and_read

CHUNK_BYTES = 1 << 21
PART_BYTES = 1 << 22
ROWS_AT_ONCE = 1 << 19
CHUNKS_IN_A_TASK = 4

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_ROLL = np.uint64(0xD6E8FEB86659FD93)


def _chunks(docs: DataFrame) -> DataFrame:
    """(chunk, lang, size, body): texts of one language, joined to about ``CHUNK_BYTES``; documents stay whole.

    ``body`` is compressed, ``size`` is its full size. So Spark moves a third of
    the bytes, and a batch of chunks takes little memory.
    """
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, texts = TaskContext.get().partitionId() << 32, 0, {}

        def rows() -> pa.RecordBatch:
            bodies = [b"\n".join(own) for own in texts.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(chunk, chunk + len(texts)), pa.int64()), pa.array(list(texts), pa.string()),
                 pa.array(map(len, bodies), pa.int64()),
                 pa.array([pa.compress(body, "zstd", asbytes=True) for body in bodies], pa.binary())],
                ["chunk", "lang", "size", "body"])

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                body = (text.as_py() or "").encode().translate(_LOWER)
                texts.setdefault(lang.as_py(), []).append(body)
                size += len(body)
                if size >= CHUNK_BYTES:
                    yield rows()
                    chunk, size, texts = chunk + len(texts), 0, {}
        if texts:
            yield rows()

    return (docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
            .mapInArrow(build, "chunk long, lang string, size long, body binary"))


def _body(chunk: dict) -> bytes:
    return pa.decompress(chunk["body"], chunk["size"], "zstd", asbytes=True)


def _words(body: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of each word in the vocabulary, the vocabulary, and the piece of text that each word lies in."""
    data = np.frombuffer(body, np.uint8)
    inside = ~_GAP[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.cumsum(_BREAK[data])[starts]


def _places(pieces: np.ndarray, size: int) -> np.ndarray:
    """Where the phrases of ``size`` words begin; a phrase never leaves its piece."""
    last = len(pieces) - size + 1
    return np.flatnonzero(pieces[:max(last, 0)] == pieces[size - 1:]) if last > 0 else np.zeros(0, np.int64)


def _hashes(body: bytes, lang: str, longest: int) -> tuple[np.ndarray, pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of a chunk, and for each phrase length the places and the hashes of the phrases."""
    ids, vocabulary, pieces = _words(body)
    own = pd.util.hash_array(np.array([*vocabulary.to_pylist(), lang], object), categorize=False)
    hashes = own[ids]
    rolled, found = np.full(len(ids), own[-1]), []
    for size in range(1, longest + 1):
        rolled = rolled[:len(ids) - size + 1] * _ROLL + hashes[size - 1:] if len(ids) >= size else rolled[:0]
        places = _places(pieces, size)
        found.append((places, mix(rolled[places] ^ np.uint64(size))))
    return ids, vocabulary, found


def _dealt(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Hashes as the number of their part, then 32 bits that tell them apart within it."""
    return (hashes % np.uint64(parts)) << np.uint64(32) | hashes >> np.uint64(32)


def _distinct(phrases: list[tuple[np.ndarray, np.ndarray]], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct dealt hashes of a chunk in ascending order, and how often each occurs."""
    return np.unique(_dealt(np.concatenate([own for _, own in phrases]), parts), return_counts=True)


def _frequent_hashes(chunks: DataFrame, parts: int, longest: int, least: int) -> DataFrame:
    """(chunk, found): for each chunk, which of its hashes all chunks together hold ``least`` times or more.

    ``found`` has one bit for each distinct hash of the chunk, by parts. Parts without frequent ones are left out.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                found, counts = _distinct(_hashes(_body(chunk), chunk["lang"], longest)[2], parts)
                bounds = np.flatnonzero(np.diff(found >> np.uint64(32), prepend=np.uint64(parts), append=np.uint64(parts)))
                owners = (found[bounds[:-1]] >> np.uint64(32)).astype(np.int64)
                found, counts = found.astype("<u4"), np.minimum(counts, least).astype("<u4")
                cuts = list(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), pa.array([chunk["chunk"]] * len(cuts), pa.int64()),
                     pa.array([found[start:end].tobytes() for start, end in cuts], pa.binary()),
                     pa.array([counts[start:end].tobytes() for start, end in cuts], pa.binary())],
                    ["part", "chunk", "hashes", "counts"])

    def add_up(blocks: pa.Table) -> pa.Table:
        own = [np.frombuffer(one.as_py(), "<u4") for one in blocks["hashes"]]
        counts = np.concatenate([np.frombuffer(one.as_py(), "<u4") for one in blocks["counts"]])
        _, place = np.unique(np.concatenate(own), return_inverse=True)
        often = (np.bincount(place, counts) >= least)[place]
        bounds = np.cumsum([0, *map(len, own)]).tolist()
        bits = [np.packbits(often[start:end]).tobytes() for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
        kept = pa.table({"part": blocks["part"], "chunk": blocks["chunk"], "often": pa.array(bits, pa.binary())})
        return kept.filter(pa.array([any(one) for one in bits], pa.bool_()))

    dealt = chunks.mapInArrow(deal, "part long, chunk long, hashes binary, counts binary")
    return (dealt.groupBy("part").applyInArrow(add_up, "part long, chunk long, often binary")
            .groupBy("chunk").agg(F.collect_list(F.struct("part", "often")).alias("found")))


def _exact_counts(chunks: DataFrame, parts: int, longest: int) -> DataFrame:
    """(lang, phrase, n) from chunks with their ``found``, for the phrases with frequent hashes."""
    def count_chunk(chunk: dict) -> pa.Table:
        ids, vocabulary, phrases = _hashes(_body(chunk), chunk["lang"], longest)
        known, often = _distinct(phrases, parts)[0], []
        for own in sorted(chunk["found"] or [], key=lambda own: own["part"]):
            start, end = np.searchsorted(known, np.array([own["part"], own["part"] + 1], np.uint64) << np.uint64(32))
            bits = np.unpackbits(np.frombuffer(own["often"], np.uint8), count=end - start)
            often.append(known[start:end][bits.astype(bool)])
        frequent = np.concatenate([np.zeros(0, np.uint64), *often])
        texts, counts = [pa.array([""], pa.large_string())], [np.array([len(ids)])]
        for size, (places, hashes) in enumerate(phrases, 1):
            hashes = _dealt(hashes, parts)
            places = places[np.append(frequent, np.uint64(0))[np.searchsorted(frequent, hashes)] == hashes]
            # Equal words have equal numbers, so numbering pairs, then triples, keeps phrases apart.
            number = ids[places]
            for k in range(1, size):
                number = np.unique(number * len(vocabulary) + ids[places + k], return_inverse=True)[1]
            _, first, own = np.unique(number, return_index=True, return_counts=True)
            words = [vocabulary.take(pa.array(ids[places[first] + k])) for k in range(size)]
            texts.append(pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())))
            counts.append(own)
        texts, counts = pa.concat_arrays(texts), pa.array(np.concatenate(counts), pa.int64())
        return pa.table({"lang": pa.repeat(pa.scalar(chunk["lang"]), len(counts)), "phrase": texts, "n": counts})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def summed() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(waiting).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])
            return table.cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])).to_batches(10_000)

        for batch in batches:
            for k in range(len(batch)):
                waiting.append(count_chunk(batch.slice(k, 1).to_pylist()[0]))
                rows += len(waiting[-1])
                if rows >= ROWS_AT_ONCE:
                    yield from summed()
                    waiting, rows = [], 0
        if waiting:
            yield from summed()

    return chunks.mapInArrow(count, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, n, size): the phrases of up to ``longest`` words found ``least`` times or more.

    A row with the empty phrase and size 0 holds the number of all words of
    the language. Counts are exact.
    """
    chunks = write_and_read(_chunks(docs), "text-chunks")
    parts = 1 + (chunks.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    frequent = write_and_read(_frequent_hashes(chunks, parts, longest, least), "frequent-phrases")
    dealt = chunks.repartition(1 + parts // CHUNKS_IN_A_TASK, "chunk").join(frequent, "chunk", "left")
    return (_exact_counts(dealt, parts, longest)
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))
            .where((F.col("n") >= least) | (F.col("size") == 0)))


def _score(whole: str, left: str, right: str) -> Column:
    """floor(1000000 * whole**2 / (left * right)) in exact whole numbers."""
    return F.expr(f"cast(1000000 * cast({whole} as decimal(16,0)) * cast({whole} as decimal(16,0)) as decimal(38,0)) "
                  f"div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0)))")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than apart.

    ``docs`` needs text and lang; other columns are ignored. A-Z count as a-z.
    Texts are split at ``.,;:!?`` and line ends, and phrases of 2 to
    ``longest`` words lie between two such marks. A phrase found a times, cut
    into parts found l and r times, scores floor(1000000 a a / (l r)), by the
    cut that scores lowest. Phrases found fewer than ``least`` times are left
    out, and so are those of which ``inside_percent`` or more lie in one longer
    phrase. Equal scores are ordered by a, then by the bytes of the phrase.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score. Null texts count as empty, a null lang as ``und``; repeated rows
    count again. An empty table gives no rows.
    """
    counts = write_and_read(phrase_counts(docs, longest, least), "phrase-counts")
    phrases = counts.where("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    def merged(stream: DataFrame, part: Column, shorter: DataFrame, name: str) -> DataFrame:
        """Merge the stream, sorted by ``part``, with the sorted counts of the phrases that ``part`` names."""
        shorter = shorter.select("lang", F.col("phrase").alias("part"), F.col("a").alias(name))
        return stream.withColumn("part", part).join(shorter.hint("merge"), ["lang", "part"], "left").drop("part")

    stream, cuts = phrases.where("size > 1"), []
    for size in range(1, longest):
        stream = merged(stream, F.array_join(F.slice(words, 1, size), " "), phrases, f"l{size}")
        stream = merged(stream, F.array_join(F.slice(words, size + 1, longest), " "), phrases, f"r{size}")
        # The last words of a shorter phrase are no phrase, so this cut is null there.
        cuts.append(F.when(F.col(f"r{size}").isNotNull(), F.struct(
            _score("a", f"l{size}", f"r{size}").alias("score"), F.lit(size), F.col(f"l{size}").alias("l"), F.col(f"r{size}").alias("r"))))
    within = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: F.array_join(F.slice(words, start, size), " "))))
    longer = phrases.where("size > 2").select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    totals = counts.where("size = 0").select("lang", "n")
    scored = (merged(stream, F.col("phrase"), longer, "around")
              .where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
              .withColumn("cut", F.array_min(F.array_compact(F.array(*cuts))))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Each bucket of a language gives its best first, so that no task ranks a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(buckets))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
