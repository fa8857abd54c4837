"""Piece counts of pre-tokens, each distinct pre-token counted once per worker.

A pre-token here is a stretch of text that starts at a space following a
non-space character. Neither byte-level BPE with the usual split pattern nor
sentencepiece BPE without pieces that continue over a space ever merges across
such a point, so a text has as many pieces as its pre-tokens together.
"""

from __future__ import annotations

import os
import re

import numpy as np

#: Pre-tokens that a worker remembers, and their characters; beyond either it starts anew, which bounds memory.
CACHE_ENTRIES, CACHE_CHARS = 1_000_000, 50_000_000

_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
_BOUNDARY = re.compile(r"(?<=\S)(?= )")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KeyNumbers(dict):
    """Numbers each new pre-token key and remembers it until it has been taken."""

    def __init__(self):
        super().__init__()
        self.new: list = []
        self.chars = 0

    def __missing__(self, key):
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def take_new(self) -> list:
        """The keys numbered since the last call, in order."""
        keys, self.new = self.new, []
        self.chars += sum(len(key[0]) if isinstance(key, tuple) else len(key) for key in keys)
        return keys

    def full(self) -> bool:
        return len(self) > CACHE_ENTRIES or self.chars > CACHE_CHARS


def split_text(text: str) -> list:
    """The pre-token keys of one text.

    A key leaves out the space that its pre-token starts with. The first
    pre-token is kept as it is, in a 1-tuple.
    """
    if text.startswith(" ") or _WIDE_SPACE.search(text):
        first, *rest = _BOUNDARY.split(text)
        parts = [first, *(part[1:] for part in rest)]
    else:
        parts = text.split(" ")
    parts[0] = (parts[0],)
    return parts


class PieceCounts:
    """The number of pieces of every pre-token met so far."""

    def __init__(self, count):
        self._count = count
        self._index, self._counts = KeyNumbers(), np.zeros(0, np.int64)

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """Pieces of each text: its pre-token frequencies joined with the pre-tokens' counts, summed."""
        if self._index.full():
            self._index, self._counts = KeyNumbers(), np.zeros(0, np.int64)
        number, found = self._index.__getitem__, []
        for text in texts:
            keys = split_text(text)
            found.append(np.fromiter(map(number, keys), np.int64, len(keys)))
        if new := self._index.take_new():
            self._counts = np.concatenate([self._counts, self._count(new)])
        return np.array([self._counts[numbers].sum() for numbers in found], np.int64)


def _sentencepiece_counter(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def count(keys: list) -> np.ndarray:
        # The model puts a space before every text: it stands for the one that a key leaves out.
        counts = [len(x) for x in model.encode([key[0] if isinstance(key, tuple) else key for key in keys], num_threads=1)]
        for i, key in enumerate(keys):
            if not isinstance(key, tuple) and not key.strip(" "):
                counts[i] = len(model.encode("a " + key)) - 1  # only spaces, at the end of a text
        return np.array(counts, np.int64)

    return count


def _tokenizers_counter(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)

    def count(keys: list) -> np.ndarray:
        texts = [key[0] if isinstance(key, tuple) else " " + key for key in keys]
        return np.array([len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)], np.int64)

    return count


_counters: dict[str, PieceCounts] = {}


def piece_counts(path: str) -> PieceCounts:
    """This worker's counts for a tokenizer file: ``.json`` (byte-level BPE) or ``.model`` (sentencepiece)."""
    if path not in _counters:
        _counters[path] = PieceCounts((_sentencepiece_counter if path.endswith(".model") else _tokenizers_counter)(path))
    return _counters[path]
