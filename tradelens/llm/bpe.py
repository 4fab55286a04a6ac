"""Byte-level BPE encoding and decoding: speculate, verify, repair.

A text is split into words, and each distinct word is encoded once. For all new words of a
batch at once, greedy longest matches propose tokens. A sequence of tokens is the BPE encoding
exactly when every two neighbours are the encoding of their joint bytes, so a vectorised check
of all neighbouring pairs proves most proposals right. Only words with a pair that fails are
merged step by step.

The tokenizer file is the JSON format of the ``tokenizers`` library, for byte-level BPE without
normalizer, post-processor or dropout; results equal that library's.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.plans.tables import read_table

# How byte-level BPE splits a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words remembered by one Python worker before it starts afresh, and characters per batch:
# together they bound its memory to a few hundred megabytes.
MAX_WORDS = 800_000
BATCH_CHARS = 1_000_000
# Bytes of a word beyond which a heap of its pairs is faster than passes over the word.
LONG_WORD = 100
_ALWAYS_UNASSIGNED = "͸"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def _newer_letters() -> frozenset[str]:
    """Letters and digits that ``regex`` knows but the interpreter's older Unicode tables do not.

    The tokenizers library has the older tables too and treats them as symbols.
    """
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unassigned))


@lru_cache(maxsize=1)
def _western_words() -> re.Pattern:
    """:data:`WORDS` for texts within Latin-1, for which ``re`` is several times faster."""
    characters = "".join(map(chr, range(256)))
    letters, digits, spaces = ("".join(map(re.escape, regex.findall(c, characters))) for c in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{letters}{digits}{spaces}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")  # much faster than looking at each character
        return _western_words().findall(text)
    except UnicodeEncodeError:
        pass
    if _newer_letters().isdisjoint(text):
        return WORDS.findall(text)
    stand_in = "".join(_ALWAYS_UNASSIGNED if c in _newer_letters() else c for c in text)
    return [text[m.start() : m.end()] for m in WORDS.finditer(stand_in)]


class _Index(dict[str, int]):
    """Numbers words as they are first asked for, and lists the new ones."""

    def __init__(self, words: Iterable[str]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class WordMemory:
    """Encodes texts word by word, remembering the token ids of each distinct word."""

    #: Strings that become one id wherever they are written out in a text.
    special: dict[str, int]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and the ids of all of them in a row."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.word_index = _Index(self.special)
        self._ids = np.array(list(self.special.values()), np.int32)
        self._counts = np.ones(len(self.special), np.int64)
        self._starts = np.arange(len(self.special))
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def _words(self, text: str) -> list[str]:
        if not any(content in text for content in self.special):
            return split_words(text)
        parts = self._special_split.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split_words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Special tokens written out in a text become their own id."""
        if not hasattr(self, "word_index") or len(self.word_index) > MAX_WORDS:
            self._forget()
        rows = []
        for text in texts:
            words = self._words(text)
            rows.append(np.fromiter(map(self.word_index.__getitem__, words), np.int64, len(words)))
        if self.word_index.new:
            counts, ids = self.encode_words(self.word_index.new)
            self.word_index.new = []
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(counts) - counts])
            self._counts = np.concatenate([self._counts, counts])
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        out = []
        for index in rows:
            counts = self._counts[index]
            shift = np.repeat(self._starts[index] - (np.cumsum(counts) - counts), counts)
            out.append(self._ids[shift + np.arange(len(shift))])
        return out


class BpeVocabulary(WordMemory):
    """Tokens and merges of a tokenizer file, encoding by speculated matches."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        unsupported = [k for k in ("normalizer", "post_processor") if spec.get(k)]
        pre = spec["pre_tokenizer"] or {}
        if unsupported or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizer files are supported")
        to_byte = byte_characters()
        vocab = spec["model"]["vocab"]
        self.tokens: list[bytes] = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(map(to_byte.__getitem__, token))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        n = self.size = len(self.tokens)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._ranks = {key: (rank, int(m)) for rank, (key, m) in enumerate(zip((left * n + right).tolist(), made))}
        order = np.argsort(left * n + right, kind="stable")
        self._pair_keys, self._pair_ranks = (left * n + right)[order], order
        # How each token is made: by which merge, of which two tokens; single bytes by none.
        self._rank, self._left, self._right = np.full(n, -1), np.arange(n), np.arange(n)
        self._rank[made[::-1]], self._left[made[::-1]], self._right[made[::-1]] = (
            np.arange(len(merges))[::-1], left[::-1], right[::-1],
        )
        self._bytes = {self.tokens[i]: i for i in vocab.values() if len(self.tokens[i]) == 1}

        # Greedy matches may only propose tokens that are the encoding of their own bytes.
        self._matcher = ahocorasick.Automaton()
        self._length = np.array([len(t) for t in self.tokens])
        for i in vocab.values():
            if 0xFF not in self.tokens[i] and self.merge(self.tokens[i]) == [i]:
                self._matcher.add_word(self.tokens[i].decode("latin-1"), i)
        self._matcher.make_automaton()

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of one word: the earliest merge first, from the left."""
        ids = [self._bytes[word[i : i + 1]] for i in range(len(word))]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        none = (len(self._ranks), 0)
        while len(ids) > 1:
            pairs = [self._ranks.get(a * self.size + b, none) for a, b in zip(ids, ids[1:])]
            best = min(pairs)
            if best is none:
                break
            merged, i = [], 0
            while i < len(ids):
                if i < len(pairs) and pairs[i] == best:
                    merged.append(best[1])
                    i += 2
                else:
                    merged.append(ids[i])
                    i += 1
            ids = merged
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap of pairs, so that the time hardly grows faster than the word."""
        end, ranks, size = len(ids), self._ranks, self.size
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                key = ids[i] * size + ids[after[i]]
                if key in ranks:
                    rank, made = ranks[key]
                    heappush(heap, (rank, i, key, made))

        for i in range(end - 1):
            offer(i)
        while heap:
            _, i, key, made = heappop(heap)
            j = after[i]
            # A token that has been merged away is -1, so pairs that it was part of no longer match.
            if ids[i] < 0 or j >= end or ids[i] * size + ids[j] != key:
                continue
            ids[i], ids[j] = made, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [x for x in ids if x >= 0]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of tokens: is it the encoding of its joint bytes?

        Undoes the merges of both tokens from the last to the first. The pair fails if, in any
        state on the way, the tokens that meet at the border would have merged before the merge
        undone last. Of equal merges the one further left comes first.
        """
        a, b, good = a.copy(), b.copy(), np.ones(len(a), bool)
        # The next merge on record: its rank, and half a step more if it lies right of the border.
        limit, rows = np.full(len(a), np.inf), np.arange(len(a))
        while len(rows):
            key = a[rows] * self.size + b[rows]
            at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
            joins = (self._pair_keys[at] == key) & (self._pair_ranks[at] < limit[rows])
            good[rows[joins]] = False
            rank_a, rank_b = self._rank[a[rows]], self._rank[b[rows]]
            more = ~joins & ((rank_a >= 0) | (rank_b >= 0))
            rows, rank_a, rank_b = rows[more], rank_a[more], rank_b[more]
            undo_a = rank_a > rank_b
            limit[rows] = np.where(undo_a, rank_a, rank_b + 0.5)
            a[rows[undo_a]] = self._right[a[rows[undo_a]]]
            b[rows[~undo_a]] = self._left[b[rows[~undo_a]]]
        return good

    def speculate(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedy longest matches of all words: token ids, the word of each, and which words they prove."""
        # 0xFF never occurs in UTF-8, so no match crosses a word's end.
        joined = b"\xff".join(words).decode("latin-1")
        found = np.array(list(self._matcher.iter_long(joined)), np.int64).reshape(-1, 2)
        lengths = np.array([len(w) for w in words], np.int64)
        ids, word_of = found[:, 1], np.searchsorted(np.cumsum(lengths + 1) - 1, found[:, 0] + 1)
        proved = np.bincount(word_of, self._length[ids], len(words)) == lengths
        near = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, which = np.unique(ids[near] * self.size + ids[near + 1], return_inverse=True)
        fits = self.compatible(pairs // self.size, pairs % self.size)[which]
        proved[word_of[near[~fits]]] = False
        return ids, word_of, proved

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        as_bytes = [w.encode() for w in words]
        ids, word_of, proved = self.speculate(as_bytes)
        failed = np.flatnonzero(~proved)
        repaired = [self.merge(as_bytes[i]) for i in failed.tolist()]
        kept = proved[word_of]
        counts = np.bincount(word_of, minlength=len(words))
        counts[failed] = [len(x) for x in repaired]
        all_ids = np.concatenate([ids[kept], np.array([i for x in repaired for i in x], np.int64)])
        owners = np.concatenate([word_of[kept], np.repeat(failed, counts[failed])])
        return counts, all_ids[np.argsort(owners, kind="stable")]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def vocabulary(tokenizer_json: str) -> BpeVocabulary:
    """The vocabulary of a tokenizer file's content, built once per Python worker."""
    return BpeVocabulary(tokenizer_json)


def text_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about ``BATCH_CHARS`` characters (or one text), and their texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and total + size > BATCH_CHARS:
                part = batch.slice(start, i - start)
                yield part, [t or "" for t in part[column].to_pylist()]
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            part = batch.slice(start)
            yield part, [t or "" for t in part[column].to_pylist()]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.LargeListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids])).cast(pa.list_(pa.int32()))


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file: ``path``, or ``name`` in the folder ``TOKENIZER_DIR``.

    Only the driver reads it; tasks get the content, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_fields(docs: DataFrame, *fields: T.StructField) -> T.StructType:
    return T.StructType([*(f for f in docs.schema if f.name not in {x.name for x in fields}), *fields])


def encode_texts(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``.

    With ``decode``, the column ``decoded`` holds the text those ids give back. A NULL text
    counts as empty and has no ids. Existing columns of these names are replaced; ``docs`` needs
    unique column names. ``tokenizer`` is the path of a tokenizer file.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    new = [T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    new += [T.StructField("decoded", T.StringType())] if decode else []
    schema = with_fields(docs, *new)
    kept = [f.name for f in schema][: -len(new)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(content.value)
        for batch, texts in text_batches(batches, text_col):
            ids = bpe.encode(texts)
            columns = [batch[c] for c in kept] + [id_lists(ids)]
            if decode:
                columns.append(pa.array([bpe.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *(f.name for f in new)])

    return docs.mapInArrow(encode, schema)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
