"""Canonical, length-limited Huffman codes over numpy arrays."""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints: each stretch is decoded on its own.
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits, by package-merge. Counts are positive, at most ``2**limit`` of them."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    coins, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(limit):
        pool = np.concatenate([coins, packages])
        by_weight = np.argsort(pool, kind="stable")
        levels.append(by_weight < len(coins))
        pool = pool[by_weight]
        packages = pool[: len(pool) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(len(coins), np.int64), 2 * len(coins) - 2
    for is_coin in reversed(levels):
        own = int(is_coin[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    result = np.empty_like(lengths)
    result[order] = lengths
    return result


class Codebook:
    """The canonical code of some ids: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        spans = 1 << (self.width - lengths)
        starts = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self._code, self._length = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self._code[ids], self._length[ids] = starts >> (self.width - lengths), lengths
        # Every possible next `width` bits, with the id they start with and that id's length.
        self._table = np.zeros(1 << self.width, np.uint64)
        self._table[: int(spans.sum())] = np.repeat(ids.astype(np.uint64) << np.uint64(6) | lengths.astype(np.uint64), spans)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts of ``counts`` ids each (one at least); every text starts at a 32-bit word.

        Returns the big-endian words, the words of each text, the bit offsets of
        all checkpoints in their text, and the checkpoints of each text.
        """
        length = self._length[ids].astype(np.int64)
        ends = np.cumsum(counts)
        bits = np.concatenate([[0], np.cumsum(length)])
        sizes = bits[ends] - bits[ends - counts]
        words = -(-sizes // 32)
        shift = 32 * (np.cumsum(words) - words) - bits[ends - counts]
        at = bits[:-1] + np.repeat(shift, counts)
        value = self._code[ids] << (64 - length - (at & 31)).astype(np.uint64)
        # A code lies in the word where it starts and perhaps the next.
        starts = np.flatnonzero(np.diff(at >> 5, prepend=-1))
        word, out = at[starts] >> 5, np.zeros(int(words.sum()) + 1, np.uint64)
        out[word] = np.add.reduceat(value >> np.uint64(32), starts)
        out[word + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), starts)
        marks = -(-counts // CHECKPOINT_IDS)
        first = np.repeat(ends - counts, marks) + CHECKPOINT_IDS * (np.arange(marks.sum()) - np.repeat(np.cumsum(marks) - marks, marks))
        return out[:-1].astype(">u4"), words, bits[first] - np.repeat(bits[ends - counts], marks), marks

    def decode(self, data: np.ndarray, words: np.ndarray, counts: np.ndarray, checkpoints: np.ndarray) -> np.ndarray:
        """The ids of texts as ``encode`` made them, all stretches between checkpoints side by side."""
        wide = np.concatenate([data.astype(np.uint64), np.zeros(2, np.uint64)])
        wide = wide[:-1] << np.uint64(32) | wide[1:]
        marks = -(-counts // CHECKPOINT_IDS)
        stretch = np.arange(marks.sum()) - np.repeat(np.cumsum(marks) - marks, marks)
        left = np.minimum(CHECKPOINT_IDS, np.repeat(counts, marks) - CHECKPOINT_IDS * stretch)
        place = np.repeat(np.cumsum(counts) - counts, marks) + CHECKPOINT_IDS * stretch
        at = checkpoints + 32 * np.repeat(np.cumsum(words) - words, marks)
        order = np.argsort(-left, kind="stable")
        at, place = at[order].astype(np.uint64), place[order]
        running = np.searchsorted(-left[order], -np.arange(CHECKPOINT_IDS), side="left")
        ids, unused = np.empty(int(counts.sum()), np.uint32), np.uint64(64 - self.width)
        for step, n in enumerate(running.tolist()):
            if not n:
                break
            now = at[:n]
            entry = self._table[(wide[(now >> np.uint64(5)).astype(np.int64)] << (now & np.uint64(31))) >> unused]
            ids[place[:n] + step] = entry >> np.uint64(6)
            now += entry & np.uint64(63)
        return ids
