"""Token counts of documents, with huge documents encoded in overlapping chunks.

A huge document is never encoded in one call. It is cut into chunks that each
run a little into the next one, and every chunk is encoded alone, with the
offsets of its tokens. Two neighbours are spliced where both of them end one
piece of text and begin another at the same place: a tokenizer encodes each
piece by itself, so what follows such a boundary does not depend on what came
before it. Boundaries close to the cut end of a chunk do not count, since text
beyond the cut could still have moved them. If the overlap has no common
boundary, as in a long run without spaces, the overlap is doubled and the
chunk encoded again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callscope.llm.piece_encoder import encoder

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024


def _boundaries(tokenizer: Tokenizer, text: str, begin: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places in the document where a piece begins, the chunk's tokens before each, and all its tokens."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words = np.array([-1 if word is None else word for word in encoding.word_ids], np.int64)
    first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
    # The end of one piece is where the next begins; start offsets may leave out a leading space.
    ends = np.array([end for _, end in encoding.offsets], np.int64)
    places = np.where(first > 0, ends[first - 1], 0) if len(first) else first
    return places + begin, first, len(words)


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, never encoding much more than ``chunk`` characters at once.

    Only a text without any piece boundary over more than a chunk, such as one
    endless word, makes a chunk grow, up to the whole text.
    """
    margin = 8 + max((len(token.content) for token in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, begin = 0, 0  # begin: a true boundary; all tokens before it are counted
    start = 0            # where the current chunk was cut
    places, before, size = _boundaries(tokenizer, text[:chunk + overlap], 0)
    end = min(len(text), chunk + overlap)
    while end < len(text):
        next_start, wider = max(end - overlap, start + 1), overlap
        while True:
            next_end = min(len(text), next_start + chunk + wider)
            next_places, next_before, next_size = _boundaries(tokenizer, text[next_start:next_end], next_start)
            common = np.intersect1d(places[(places > begin) & (places <= end - margin)], next_places[1:])
            if len(common):
                break
            # No common boundary: run the current chunk further into the next one.
            wider *= 2
            end = min(len(text), end + wider)
            places, before, size = _boundaries(tokenizer, text[start:end], start)
            if end == len(text):
                break
        if not len(common):
            break
        splice = common[-1]
        total += int(before[np.searchsorted(places, splice)] - before[np.searchsorted(places, begin)])
        begin, start, end = int(splice), next_start, next_end
        places, before, size = next_places, next_before, next_size
    if not size:
        return total
    return total + size - int(before[np.searchsorted(places, begin)])


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes (UTF-8), n_tokens without added special tokens, and over_limit
    (n_tokens > ``limit``). Null texts count as empty, with no tokens. Special
    strings inside a text are treated as the tokenizer file says. Repeated
    rows give repeated results; an empty table gives an empty one.
    ``tokenizer_path`` must be readable on every executor.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts = [len(encode.encode(text)) // 4 if len(text) <= chunk else
                      count_in_chunks(encode.tokenizer, text, chunk)
                      for text in (one.as_py() for one in texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
