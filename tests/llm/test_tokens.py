"""Token counts and token-id files against the tokenizer library."""

import os
import random
import zlib

import numpy as np
import pytest
from made_up import ODD_TEXTS, table, words
from pyspark.sql import functions as F

from callscope.llm.piece_encoder import PieceEncoder
from callscope.llm.range_coder import FrequencyTable, decode_blocks, encode_blocks
from callscope.llm.token_blocks import read_token_blocks, write_token_blocks
from callscope.llm.token_counts import count_in_chunks, token_counts

PARTS = ["a", "b", "É", "'", "s", " ", " ", "  ", "\n", "\t", ".", "1", "!!", "<|endoftext|>", "\x1c", "中", "'re", "\r\n",
         "\U0001f600", "word", "Then"]


def tokenizer(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_and_chunks_equal_whole_texts(name):
    encoder, draw = PieceEncoder(tokenizer(name)), random.Random(3)
    for _ in range(1500):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 120)))
        assert encoder.encode(text) == encoder.whole(text)
        assert count_in_chunks(encoder.tokenizer, text, draw.choice([20, 50]), draw.choice([4, 30])) == \
            len(encoder.whole(text)) // 4
    assert count_in_chunks(encoder.tokenizer, "x" * 3000, 50, 8) == len(encoder.whole("x" * 3000)) // 4


def test_counts_of_documents(spark):
    texts = [*ODD_TEXTS, " ".join(words(1, 4000))]
    whole = PieceEncoder(tokenizer()).whole
    want = [(k, len((text or "").encode()), len(whole(text or "")) // 4) for k, text in enumerate(texts)]
    found = token_counts(table(spark, texts), tokenizer(), limit=512, chunk=5000).collect()
    assert sorted(tuple(row)[:3] for row in found) == want
    assert all(row.over_limit == (row.n_tokens > 512) for row in found)
    assert token_counts(table(spark, []), tokenizer()).count() == 0


def test_range_coder_round_trip():
    draw = np.random.default_rng(0)
    blocks = [(draw.zipf(1.4, size) % 5000).astype(np.uint32) for size in (0, 1, 127, 128, 129, 70_000, 65_536)]
    frequencies = FrequencyTable(np.bincount(np.concatenate(blocks)))
    assert int(frequencies.frequency.sum()) == 1 << frequencies.bits
    coded = encode_blocks(blocks, frequencies)
    for block, found in zip(blocks, decode_blocks(coded, [len(block) for block in blocks], frequencies), strict=True):
        assert (block == found).all()


def test_block_files_round_trip(spark, tmp_path):
    texts = [*ODD_TEXTS, *(" ".join(words(k, 300)) for k in range(40))]
    docs = table(spark, texts).orderBy(F.rand(1))
    write_token_blocks(docs, str(tmp_path / "ids"), tokenizer(), end_id=2)
    whole, start = PieceEncoder(tokenizer()).whole, 0
    found = {row.doc_id: row for row in read_token_blocks(spark, str(tmp_path / "ids")).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        want = whole(text or "") + np.array([2], "<u4").tobytes()
        assert (found[k].start, found[k].n_tokens, bytes(found[k].ids)) == (start, len(want) // 4, want)
        start += len(want) // 4
    blocks = spark.read.parquet(str(tmp_path / "ids" / "blocks"))
    assert all(zlib.crc32(row.payload) == row.checksum for row in blocks.collect())
    write_token_blocks(docs.limit(0), str(tmp_path / "none"), tokenizer(), end_id=2)
    assert read_token_blocks(spark, str(tmp_path / "none")).count() == 0
