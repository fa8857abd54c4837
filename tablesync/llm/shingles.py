"""Word shingles of whole texts as 64-bit hashes, and their HyperMinHash registers."""

from __future__ import annotations

import numpy as np

from tablesync.llm.rolling import RangeHash, mixed

#: Bits of a register that follow the minimum's leading one; the rest counts its leading zeros.
MANTISSA_BITS = 10

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, all in a row; and how many each text has.

    A-Z count as lower case. A text of fewer than ``words`` words, but not none,
    has its whole sequence as its only shingle.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(_LOWER), np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~_SPACE[data], [False]]))).reshape(-1, 2)
    if not len(edges):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = RangeHash(data)(edges[:, 0], edges[:, 1])
    doc = np.searchsorted(ends, edges[:, 0], side="right")
    n_words = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n_words) - n_words

    place = np.arange(len(word)) - first[doc]
    length = np.minimum(words, n_words)[doc]
    starts = np.flatnonzero(place + length <= n_words[doc])
    starts = starts[(length[starts] == words) | (place[starts] == 0)]
    value = length[starts].astype(np.uint64)
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    for i in range(words):
        value = mixed(value + np.where(i < length[starts], padded[starts + i], np.uint64(0)))
    sizes = np.bincount(doc[starts], minlength=len(texts))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    sets = [np.unique(value[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def set_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set that is not empty."""
    sizes = sizes[sizes > 0]
    return mixed(np.add.reduceat(mixed(shingles), np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def registers(shingles: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """``count`` registers for each set that is not empty.

    A register keeps a set's smallest value under one hash function as its number
    of leading zeros and the ``MANTISSA_BITS`` bits after its leading one.
    """
    sizes = sizes[sizes > 0]
    starts = np.cumsum(sizes) - sizes
    factors = np.random.default_rng(5).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sizes), count), np.uint16)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(shingles * factor, starts) | np.uint64(1)
        mantissa, exponent = np.frexp(least.astype(np.float64))
        out[:, i] = ((64 - np.minimum(exponent, 64)) << MANTISSA_BITS) | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return out


def chance_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of registers that agree by chance for disjoint sets of ``a`` and ``b`` elements."""
    zeros = np.arange(64)[:, None]

    def share(sizes: np.ndarray) -> np.ndarray:
        return np.exp(-sizes * 2.0 ** -(zeros + 1)) - np.exp(-sizes * 2.0**-zeros)

    return (share(a) * share(b)).sum(axis=0) / (1 << MANTISSA_BITS)


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with others from their registers, without what agrees by chance."""
    chance = chance_matches(np.array([size]), sizes)
    return ((others == one).mean(axis=1) - chance) / (1 - chance)
