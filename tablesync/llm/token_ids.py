"""Token ids of whole texts under a ``tokenizers`` file.

A worker encodes each distinct key of its texts once and puts the ids of a text
together from those of its keys (:mod:`tablesync.llm.token_keys` says why this
gives the same ids). Texts are encoded whole if the file's tokenizer is not
byte-level BPE with the usual split pattern.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesync.llm.token_keys import KeyIds, token_keys

#: Keys that are encoded in one call.
BATCH = 64

_ONE_WORD = re.compile(r" ?\S+")


def _special_strings(path: str) -> list[str] | None:
    """The strings that a file's tokenizer takes out first; None if texts cannot be cut for it."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, added = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    usual = spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not spec.get("normalizer")
    spaced = any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
    return [t["content"] for t in added] if usual and not spaced else None


class TokenIds:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        self._special = _special_strings(path)
        self._line = self._encode("\n")
        self._known = KeyIds(self._encode_keys)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_keys(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode single words many at a time, on lines of their own, and all other keys one by one."""
        starts, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        is_word = np.array([self._special is not None and _ONE_WORD.fullmatch(key) is not None for key in keys], bool)
        words = np.flatnonzero(is_word)
        parts, base = [], 0
        for group in [*(words[at : at + BATCH] for at in range(0, len(words), BATCH)), *np.flatnonzero(~is_word).reshape(-1, 1)]:
            ids = self._encode("\n".join([keys[i] for i in group]))
            breaks = np.flatnonzero(ids == self._line[0]) if is_word[group[0]] else np.zeros(0, np.int64)
            first = np.concatenate([[0], breaks + 1])
            starts[group], sizes[group] = base + first, np.append(breaks, len(ids)) - first
            parts.append(ids)
            base += len(ids)
        return np.concatenate(parts), starts, sizes

    def of_texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each text, and how many belong to each text."""
        if self._special is None:
            keys, per_text = pc.fill_null(texts, ""), np.ones(len(texts), np.int64)
        else:
            keys, per_text = token_keys(texts, self._special)
        return self._known.of_keys(keys, per_text, end_id)


_known: dict[str, TokenIds] = {}


def encode_texts(path: str, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, ``end_id`` after each text, and how many belong to each text. A null text is empty."""
    if path not in _known:
        _known[path] = TokenIds(path)
    return _known[path].of_texts(texts, end_id)
