"""Byte-level BPE from a file of ranks, encoding in linear time and decoding.

Merging pairs step by step takes longer the longer a word is. Here an
Aho-Corasick automaton finds the longest token at every place in one pass. The
encoder takes the longest one that can stand next to the token before it and goes
back where none can. Two tokens can stand side by side if merging their bytes
leaves them apart; a sequence in which all neighbours can is the one that merging
gives. Bytes are held as Latin-1 characters, one each, which the automaton needs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.portions import binary_column, portions
from tablesync.llm.token_keys import KeyIds, token_keys
from tablesync.session import read_table

#: How a text is split before bytes are merged.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pairs of tokens whose compatibility is remembered.
CACHE_PAIRS = 2_000_000


def read_ranks(path: str) -> dict[str, int]:
    """The tokens of a rank file (base64 and rank per line), as Latin-1 text."""
    with open(path, "rb") as file:
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class BytePairs:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[str, int]):
        import ahocorasick

        self._ranks = ranks
        size = max(ranks.values()) + 1
        self._token = [""] * size
        # The two tokens that merge into a token; -1 for single bytes, which no merge makes.
        self._left, self._right = [-1] * size, [-1] * size
        # The longest token that a token starts with, besides itself.
        self._shorter = [-1] * size
        self._apart: dict[int, bool] = {}
        found = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self._token[rank] = token
            if len(token) > 1 and not self._find_parts(token, rank):
                continue  # no merge makes this token: it only stands for a whole word
            found.add_word(token, (rank, len(token) - 1))
        for token, rank in ranks.items():
            self._shorter[rank] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in found), -1)
        found.make_automaton()
        self._longest = found
        self._lengths = np.array([len(token) for token in self._token])
        self._bytes = np.frombuffer("".join(self._token).encode("latin-1"), np.uint8)

    def _find_parts(self, token: str, rank: int) -> bool:
        for n in range(1, len(token)):
            left, right = self._ranks.get(token[:n], rank), self._ranks.get(token[n:], rank)
            if left < rank and right < rank and self._stay_apart(left, right, rank):
                self._left[rank], self._right[rank] = left, right
                return True
        return False

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether merges below rank ``limit`` keep the border between two tokens.

        Follows the border back in time: undo the later of the two merges next to it,
        and see whether a merge across it would have come first. Of equal merges the
        leftmost comes first.
        """
        while True:
            if self._ranks.get(self._token[left] + self._token[right], limit) < limit:
                return False
            made_left, made_right = self._left[left] >= 0, self._left[right] >= 0
            if made_left and (left > right or not made_right):
                limit, left = left, self._right[left]
            elif made_right:
                limit, right = right + 1, self._left[right]
            else:
                return True

    def _can_follow(self, left: int, right: int) -> bool:
        pair = left * len(self._token) + right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= CACHE_PAIRS:
                self._apart.clear()
            known = self._apart[pair] = self._stay_apart(left, right, len(self._token))
        return known

    def encode_word(self, word: str) -> list[int]:
        """The ids of one match of ``SPLIT``, given as Latin-1 text."""
        if word in self._ranks:
            return [self._ranks[word]]
        longest = [-1] * len(word)
        for end, (rank, before) in self._longest.iter(word):
            longest[end - before] = rank
        ids: list[int] = []
        closed = bytearray(len(word) + 1)  # places from which no way leads to the end
        at, token = 0, longest[0]
        while at < len(word):
            while token >= 0 and (closed[at + len(self._token[token])] or ids and not self._can_follow(ids[-1], token)):
                token = self._shorter[token]
            if token >= 0:
                ids.append(token)
                at += len(self._token[token])
                token = longest[at] if at < len(word) else -1
            else:
                closed[at] = 1
                token = ids.pop()
                at -= len(self._token[token])
        return ids

    def encode_keys(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of texts in a row, and per text where its own start and how many they are."""
        ids: list[int] = []
        ends = []
        for key in keys:
            for word in SPLIT.findall(key):
                ids += self.encode_word(word.encode().decode("latin-1"))
            ends.append(len(ids))
        starts = np.array([0, *ends])
        return np.array(ids, np.uint32), starts[:-1], np.diff(starts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and how many each id has."""
        sizes = self._lengths[ids]
        ends = np.cumsum(sizes)
        starts = np.cumsum(self._lengths) - self._lengths
        return self._bytes[np.repeat(starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


_known: dict[str, tuple[BytePairs, KeyIds]] = {}


def _vocabulary(path: str) -> tuple[BytePairs, KeyIds]:
    if path not in _known:
        pairs = BytePairs(read_ranks(path))
        _known[path] = pairs, KeyIds(pairs.encode_keys)
    return _known[path]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit) of every row of ``docs`` under a rank file.

    A null or empty text has no ids. Null and repeated ``doc_id`` values are carried
    over, one result row per input row. Strings of special tokens are plain text.
    Other columns are not read.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = _vocabulary(ranks)
        for part in portions(batches, "text"):
            ids, counts = known.of_keys(*token_keys(part["text"]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts), binary_column(ids.astype("<u4"), counts * 4)], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of :func:`encode_documents` with the UTF-8 bytes that their ids stand for, ``decoded``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, _ = _vocabulary(ranks)
        for part in portions(batches, "ids"):
            counts = part["n_tokens"].to_numpy()
            data, sizes = pairs.decode(np.frombuffer(b"".join(part["ids"].to_pylist()), "<u4"))
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_tokens"], part["ids"], binary_column(data, np.diff(ends))], ["doc_id", "n_tokens", "ids", "decoded"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, with checksums of their ids and of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
