"""Texts cut into keys that a byte-level tokenizer treats on their own.

Byte-level BPE splits a text with a pattern before it merges bytes: contractions,
letters, digits or other characters with the space before them, and white space.
Wherever such a match must end and the next one does not depend on what came
before, a text can be cut. A text has the ids of its keys in a row, so each
distinct key needs to be encoded only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Keys that a worker remembers, and their characters; beyond either it starts anew, which bounds memory.
CACHE_KEYS, CACHE_CHARS = 1_000_000, 50_000_000

# Kinds of bytes: letter, digit, apostrophe, other ASCII character, part of a longer character, space,
# other white space, outside the text.
_LETTER, _DIGIT, _QUOTE, _OTHER, _LONG, _SPACE, _BREAK, _NONE = range(8)
_WHITE = (_SPACE, _BREAK)
_UNICODE_SPACE = r"\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.int16)
    kinds[128:] = _LONG
    for characters, kind in ((b"'", _QUOTE), (b" ", _SPACE), (b"\t\n\x0b\x0c\r", _BREAK)):
        kinds[list(characters)] = kind
    kinds[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
    kinds[[byte for byte in range(128) if chr(byte).isdigit()]] = _DIGIT
    return kinds


def _cut(before: int, here: int, after: int) -> bool:
    """Whether a key starts at a byte, by the kinds of the bytes around it."""
    if before == _NONE:
        return True
    if here in _WHITE:
        # The last white space before a word stands apart from the rest.
        return before not in _WHITE or after not in (*_WHITE, _NONE)
    if before in _WHITE:
        return before == _BREAK
    if _LONG in (before, here):
        return False
    # Apostrophes may start a contraction or belong to other characters.
    groups = {_QUOTE: _OTHER}
    return groups.get(before, before) != groups.get(here, here) and (before, here) != (_QUOTE, _LETTER)


def _cut_at_spaces(before: int, here: int, after: int) -> bool:
    return before == _NONE or here == _SPACE and before in (_LETTER, _DIGIT, _QUOTE, _OTHER)


_KINDS = _kinds()
_CUTS = np.array([rule(*kinds) for rule in (_cut, _cut_at_spaces) for kinds in product(range(8), repeat=3)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Stretches of ``data`` from each start to the next, the last up to its end, as strings."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def token_keys(texts: pa.Array, special: Iterable[str] = ()) -> tuple[pa.Array, np.ndarray]:
    """The keys of all texts in a row, and how many each text has.

    Texts that hold one of the ``special`` strings, which a tokenizer takes out
    first, or white space beyond ASCII are cut only at spaces after ASCII characters.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    pattern = "|".join([f"[{_UNICODE_SPACE}]", *(r"\Q" + s + r"\E" for s in special)])
    careful = pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    filled = sizes > 0
    here = _KINDS[data]
    around = np.full(len(here) + 2, _NONE, np.int16)
    around[1:-1] = here
    before, after = around[:-2].copy(), around[2:].copy()
    before[offsets[:-1][filled]] = _NONE
    after[offsets[1:][filled] - 1] = _NONE
    place = before * 64 + here * 8 + after
    if careful.any():
        place += np.repeat(careful, sizes) * np.int16(512)
    starts = np.flatnonzero(_CUTS[place])
    return string_array(data, starts), np.diff(np.searchsorted(starts, offsets))


class _Numbers(dict):
    """Numbers each new key and remembers it until it has been encoded."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class KeyIds:
    """The ids of every key met so far. ``encode`` gives ids, and per key where its own start there and how many they are."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._numbers, self._chars = _Numbers(), 0
        self._ids, self._starts, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def of_keys(self, keys: pa.Array, per_text: np.ndarray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` (if any) after each, and how many belong to each text."""
        if len(self._numbers) > CACHE_KEYS or self._chars > CACHE_CHARS:
            self._clear()
        coded = keys.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
        if new := self._numbers.new:
            ids, starts, sizes = self._encode(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + starts])
            self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
            self._chars += sum(map(len, new))
            self._numbers.new = []
        numbers = numbers[coded.indices.to_numpy()]
        sizes = self._sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = ends[np.cumsum(per_text)]
        counts = np.diff(text_ends, prepend=0)
        return (ids, counts) if end_id is None else (np.insert(ids, text_ends, end_id), counts + 1)
