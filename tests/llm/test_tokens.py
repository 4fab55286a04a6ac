"""BPE and token files against the tokenizers library."""

from __future__ import annotations

import random
import string
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import documents, prose
from tradelens.llm.bpe import BpeVocabulary, encode_texts, read_tokenizer
from tradelens.llm.token_files import read_token_files, token_offsets, write_token_files

PIECES = ["a", "aa", "é", " ", "  ", "\n", "'s", "'", "😀", "漢字", "ab", "the", "1", "²", "!!", "<|endoftext|>", "՘", "\x00", "ER"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_speculation_repair_and_decoding_equal_the_library(library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a" * 999, "=" * 333, " " * 77, prose(1, 500)]
    bpe = BpeVocabulary(read_tokenizer())
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == _ids(library, text)
        assert bpe.decode(ids.tolist()) == text
    cut = [[rng.randrange(50257) for _ in range(8)] for _ in range(300)]  # ids that end within characters
    assert [bpe.decode(x) for x in cut] == [library.decode(x, skip_special_tokens=False) for x in cut]


def test_very_long_words(library):
    rng = random.Random(8)
    bpe = BpeVocabulary(read_tokenizer())
    words = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoin", string.ascii_lowercase, "éü") for n in (99, 101, 5000)]
    words += ["a" * 50_001, "".join(rng.choices(string.ascii_lowercase, k=1_000_000))]
    started = time.perf_counter()
    for word, ids in zip(words, bpe.encode(words)):
        assert ids.tolist() == _ids(library, word)
    assert time.perf_counter() - started < 60


def test_encoding_a_table(spark, library):
    texts = [None, "", prose(2), prose(2), prose(3, 30000)]
    docs = documents(spark, texts).withColumnRenamed("component", "ids")
    rows = encode_texts(docs, decode=True).collect()
    assert [r.doc_id for r in rows] == list(range(5))
    assert [(r.ids, r.decoded) for r in rows] == [(_ids(library, t), t or "") for t in texts]
    assert encode_texts(docs.where("false")).count() == 0


def test_token_files_hold_documents_in_order(spark, library, tmp_path):
    texts = [prose(i, 40) for i in range(50)] + [None, ""]
    docs = documents(spark, texts).repartition(5)
    path = str(tmp_path / "ids")
    write_token_files(docs, path, end_id=2)
    stored = read_token_files(spark, path)
    assert stored.where("doc_id = 7").first().ids == _ids(library, texts[7]) + [2]
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = np.array(_ids(library, text) + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_offsets(stored).collect())) == expected
