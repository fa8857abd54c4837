"""Packing of tokenized documents into fixed windows with little padding.

Whole windows are cut from long documents. What remains of the documents is cut
into pieces and dealt to windows by Karmarkar-Karp differencing: the two partial
partitions with the largest imbalance are merged, largest window onto smallest,
until one partition is left. Its windows are nearly equal. If one of them is
over capacity, the number of windows rises and the pieces are dealt anew.
Documents are packed in blocks within their input partition, so nothing is
shuffled and a lost partition is packed again in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.portions import binary_column, portions
from tablesync.llm.pretokens import tokenizer_file
from tablesync.llm.token_ids import encode_texts
from tablesync.session import read_table

#: Windows that one differencing run fills; its work grows with their square.
BLOCK_WINDOWS = 64


def difference(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Deal items of the given sizes to ``ways`` nearly equal groups; returns each item's group."""
    n = len(sizes)
    order = np.argsort(-sizes, kind="stable")
    # A node is a partial partition: its groups' sums, falling, and their numbers. Merging makes new
    # groups, the parents of those that they join. Number 0 is an empty group, i + 1 is item i alone.
    nodes: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    i = 0
    while i < n:
        # As many equal items as there are groups are in balance from the start.
        full = i + ways <= n and sizes[order[i]] == sizes[order[i + ways - 1]]
        taken = ways if full else 1
        sums, groups = np.zeros(ways, np.int64), np.zeros(ways, np.int64)
        sums[:taken], groups[:taken] = sizes[order[i]], order[i : i + taken] + 1
        nodes.append((int(sums[-1] - sums[0]), i, sums, groups))
        i += taken
    heapq.heapify(nodes)
    parent, made = np.arange(n + 1 + ways * len(nodes)), n + 1
    while len(nodes) > 1:
        _, _, sums, groups = heapq.heappop(nodes)
        _, _, other, others = heapq.heappop(nodes)
        sums = sums + other[::-1]
        falling = np.argsort(-sums, kind="stable")
        new = np.arange(made, made + ways)
        parent[groups[falling]] = new
        parent[others[::-1][falling]] = new
        sums = sums[falling]
        heapq.heappush(nodes, (int(sums[-1] - sums[0]), made, sums, new))
        made += ways
    final = np.zeros(len(parent), np.int64)
    final[nodes[0][3]] = np.arange(ways)
    parent[nodes[0][3]] = nodes[0][3]
    group = np.arange(1, n + 1)
    while (parent[group] != group).any():
        group = parent[group]
    return final[group]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, with no window over ``capacity``. No item may be larger than it."""
    total = int(sizes.sum())
    ways = -(-total // capacity)
    while ways:
        window = difference(sizes, ways)
        over = int(np.bincount(window, sizes, ways).max()) - capacity
        if over <= 0:
            return window
        ways += max(1, over * ways // (2 * capacity))
    return np.zeros(0, np.int64)


def plan_pieces(lengths: np.ndarray, capacity: int, piece: int) -> dict[str, np.ndarray]:
    """Cut documents of the given lengths and place the pieces.

    Returns, per piece, the document's place in ``lengths``, the piece's start and
    length, its sequence (from 0) and its offset there.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    parts = [(doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    used = len(doc)

    rest = lengths - whole * capacity
    pieces = -(-rest // piece)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    within = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * piece
    size = np.minimum(piece, rest[doc] - within)
    start = whole[doc] * capacity + within
    # Documents stay together: a block ends with the document that fills its windows.
    block = (np.cumsum(rest) - rest)[doc] // (BLOCK_WINDOWS * capacity)
    edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1)) if len(doc) else np.zeros(1, int)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        window = fill_windows(size[a:b], capacity)
        order = np.lexsort((start[a:b], doc[a:b], window))
        ends = np.cumsum(size[a:b][order])
        window = window[order]
        first = np.flatnonzero(np.diff(window, prepend=-1))
        offset = ends - size[a:b][order]
        offset -= np.repeat(offset[first], np.diff(first, append=len(window)))
        number = np.cumsum(np.diff(window, prepend=-1) != 0) - 1
        parts.append((doc[a:b][order], start[a:b][order], size[a:b][order], used + number, offset))
        used += int(number[-1]) + 1
    return dict(zip(("doc", "start", "length", "sequence", "offset"), map(np.concatenate, zip(*parts, strict=True)), strict=True))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, piece: int = 256, end_id: int = 0) -> DataFrame:
    """Pack the tokens of all documents, each followed by ``end_id``, into sequences.

    Returns one row per piece: ``doc_id, start`` (the document's ids before the
    piece), ``length, doc_tokens, sequence_id, offset`` (ids before it in its
    sequence) and ``ids`` (little-endian unsigned 32-bit ids). Every id lies in
    exactly one piece and no sequence is longer than ``capacity``. Cuts are made
    at whole windows and, in the rest of a document, every ``piece`` ids.

    A null or empty text is the end id alone. Null and repeated ``doc_id`` values
    are carried over; each row is a document of its own. An empty table gives no
    rows. Other columns are not read.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 36
        for part in portions(batches, "text"):
            ids, counts = encode_texts(tokenizer, part["text"], end_id)
            plan = plan_pieces(counts, capacity, piece)
            # Pieces in the order of their ids, so that one buffer holds them all.
            order = np.lexsort((plan["start"], plan["doc"]))
            doc, start, length, sequence, offset = (plan[k][order] for k in ("doc", "start", "length", "sequence", "offset"))
            columns = [part["doc_id"].take(pa.array(doc)), start, length, counts[doc], sequences + sequence, offset]
            yield pa.RecordBatch.from_arrays([*(pa.array(c) if isinstance(c, np.ndarray) else c for c in columns), binary_column(ids.astype("<u4"), length * 4)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequences += int(sequence.max()) + 1

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
