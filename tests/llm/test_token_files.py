"""Coded numbers and token files by exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlens.llm import token_files
from matchlens.llm.word_coding import BLOCK, decode, encode

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5000])
@pytest.mark.parametrize("most", [0, 1, 50, 2**16, 2**31, 2**61, 2**64 - 1])
def test_coded_numbers_decode_to_themselves(n, most):
    rng = np.random.default_rng(n)
    numbers = rng.integers(0, most, n, dtype=np.uint64, endpoint=True)
    numbers[rng.random(n) < 0.5] >>= np.uint64(13)
    coded = encode(numbers)
    assert np.array_equal(decode(coded), numbers)
    assert len(coded.escapes) == np.count_nonzero(numbers >> np.uint64(60))
    for start, stop in ((0, 1), (n // 3, n // 2), (BLOCK, BLOCK + 7), (n - 1, n + 5)):
        assert np.array_equal(decode(coded, max(0, start), stop), numbers[max(0, start) : stop])


def test_small_numbers_share_words():
    assert len(encode(np.ones(BLOCK, np.uint64)).words) == -(-BLOCK // 60)
    assert len(encode(np.full(BLOCK, 30_000, np.uint64)).words) == BLOCK // 4


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a file of token ids"):
        list(token_files.segments(bytes(64)))


@pytest.mark.skipif(FOLDER is None, reason="no tokenizer files")
@pytest.mark.parametrize("segment_ids", [50, 1 << 20])
def test_files_hold_the_ids_of_each_document_in_order(spark, texts, no_docs, tmp_path, monkeypatch, segment_ids):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", segment_ids)
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    odd = ["<|endoftext|> a<|startoftext|>b", "ΟΔΟΣ Σ", "It's THEY'LL x's 'S", "á é́ Å 가", "İstanbul  wide space\x1cunit\x85next", "12½ ３ don't!? ...'re", "中文字 abc中"]
    rows = [*texts, *((1000 + i, t) for i, t in enumerate(odd)), (-5, "first"), (None, "no id")]
    docs = spark.createDataFrame([(t, i, 7) for i, t in rows], "text string, doc_id long, start int").repartition(5)
    token_files.write_ids(docs, path, str(tmp_path / "ids"), end_id=2)
    got = sorted(token_files.inventory(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    tokenizer, before = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: -(10**9) if r[0] is None else r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, before, len(ids), zlib.crc32(ids.tobytes())), text
        before += len(ids)
    token_files.write_ids(no_docs, path, str(tmp_path / "none"), end_id=2)
    assert token_files.inventory(spark, str(tmp_path / "none")).count() == 0
