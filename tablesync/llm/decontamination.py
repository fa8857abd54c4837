"""Removal of benchmark passages from training text.

The items' normalised words form a generalised suffix automaton. Each text is
streamed through it word by word while the length of the longest match is
tracked; once that reaches a window's length, the window's words are hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.expressions import with_own_columns
from tablesync.llm.portions import portions
from tablesync.session import read_table

#: Item words in one automaton. More items than that are matched block by block.
BLOCK_WORDS = 500_000

#: Every byte as it counts in words: letters in lower case, digits and all beyond ASCII; anything else is a space.
_NORMAL = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a text."""
    return text.translate(_NORMAL).split()


class ItemAutomaton:
    """A suffix automaton over all items' words that names the items of each window.

    A window is ``window`` words in a row, or a whole item of fewer words.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[int]] = [set()]
        self.shortest = window
        whole: dict[int, set[int]] = {}  # states that end a whole short item
        for item, words in items:
            state = 0
            for word in words:
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.items[state].add(item)
            if 0 < len(words) < window:
                self.shortest = min(self.shortest, len(words))
                whole.setdefault(state, set()).add(item)
        # An item that holds a state's words holds those of its suffix states too.
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.items[self.link[state]] |= self.items[state]
        #: Per state, the windows that end where it is reached: their length and items, the longest first.
        self.windows: list[tuple[tuple[int, frozenset[int]], ...]] = [()] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            ends = self.windows[self.link[state]]
            if state in whole:
                ends = ((self.length[state], frozenset(whole[state])), *ends)
            if self.length[self.link[state]] < window <= self.length[state]:
                ends = ((window, frozenset(self.items[state])), *ends)
            self.windows[state] = ends
        del self.items

    def _add(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        self.items.append(set())
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly ``state``'s words and ``word``, cut off from ``target`` if that has longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # another item began in the same way
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit stretches of words, as sorted starts and ends that do not overlap, and the items with a window there."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(np.diff(np.concatenate([[0], ids >= 0, [0]])))
        hits: list[tuple[int, int]] = []
        found: set[int] = set()
        for start, end in known.reshape(-1, 2).tolist():
            # A word that no item has ends every match; too few words between two such hold no window.
            if end - start >= self.shortest:
                self._stream(ids[start:end].tolist(), start, hits, found)
        return hits, found

    def _stream(self, ids: list[int], at: int, hits: list[tuple[int, int]], found: set[int]) -> None:
        follow, link, length, windows = self.next, self.link, self.length, self.windows
        state = matched = 0
        for at, word in enumerate(ids, at + 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            for size, items in windows[state]:
                if size <= matched:
                    found |= items
                    start = at - size
                    while hits and hits[-1][1] >= start:
                        start = min(start, hits.pop()[0])
                    hits.append((start, at))


def _clean(text: bytes, hits: list[tuple[int, int]]) -> bytes:
    """The text without the hit words and what stands between them."""
    normal = np.frombuffer(text.translate(_NORMAL), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[False], normal, [False]]))).reshape(-1, 2)
    kept, at = [], 0
    for start, end in hits:
        kept.append(text[at : edges[start][0]])
        at = edges[end - 1][1]
    return b"".join([*kept, text[at:]])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items' words, in blocks of bounded size."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text")).toLocalIterator():
        words = words_of(bytes(row["text"] or b""))
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    yield block


_ADDED = ["n_words", "hits", "hit_items"]


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Add to every row of ``docs`` what it shares with the benchmark ``items`` (``item_id, text``).

    New columns: ``n_words``; ``hits``, the starts and ends of hit stretches of
    words; ``hit_items``, the ids of items with a window there, each once, in no
    order. They replace columns of the same names. A null or empty text has no
    words. Items without words match nothing, a null ``item_id`` is left out of
    ``hit_items``, and rows that share an ``item_id`` count as one item.
    """
    return _searched(docs, items, window)


def _searched(docs: DataFrame, items: DataFrame, window: int, clean: bool = False) -> DataFrame:
    """The rows of :func:`find_passages`; with ``clean`` their texts lose the hit stretches in the same pass."""
    spans = "array<struct<start:int,end:int>>"
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in _ADDED]
    found = docs.select(*rest, F.lit(0).cast("long").alias("n_words"), F.array().cast(spans).alias("hits"), F.array().cast("array<bigint>").alias("hit_items"))
    matchers = [_matcher(block, window) for block in _blocks(items)]
    for matcher in matchers[:-1]:
        found = found.mapInArrow(matcher, found.schema)
    last = matchers[-1]
    return found.mapInArrow((lambda batches: _without_hits(last(batches))) if clean else last, found.schema)


def _matcher(block: list[tuple[int, list[bytes]]], window: int):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(block, window)
        for part in portions(batches, "text"):
            columns = dict(zip(part.schema.names, part.columns, strict=True))
            n_words, hits, items = [], [], []
            for text, before, named in zip(part["text"].cast(pa.binary()).to_pylist(), part["hits"].to_pylist(), part["hit_items"].to_pylist(), strict=True):
                words = words_of(text or b"")
                spans, ids = automaton.match(words)
                n_words.append(len(words))
                hits.append(_union(before, spans))
                items.append(sorted({*named, *(i for i in ids if i is not None)}))
            columns |= {name: pa.array(value, part.schema.field(name).type) for name, value in (("n_words", n_words), ("hits", hits), ("hit_items", items))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=part.schema)

    return match


def _without_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        texts = [
            _clean(text, [(s["start"], s["end"]) for s in hits]).decode() if hits else text and text.decode()
            for text, hits in zip(part["text"].cast(pa.binary()).to_pylist(), part["hits"].to_pylist(), strict=True)
        ]
        place = part.schema.get_field_index("text")
        yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))


def _union(before: list[dict], spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[list[int]] = []
    for start, end in sorted([*((s["start"], s["end"]) for s in before), *spans]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [{"start": start, "end": end} for start, end in merged]


def n_hit() -> Column:
    """Hit words of a row that :func:`find_passages` returned."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(share: float = 0.05) -> Column:
    """Whether at least ``share`` of a text's words are hit."""
    return (n_hit() > 0) & (n_hit() >= share * F.col("n_words"))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """``docs`` without contaminated rows, and without the hit stretches in the texts of the others. Other columns stay as they are."""
    return with_own_columns(docs, _ADDED, lambda rows: _searched(rows, items, window, clean=True).where(~contaminated(share)))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    found = find_passages(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        ((n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))).alias("contaminated"),
    )
