"""Removal of byte passages that occur earlier in the corpus, by prefix-free parsing.

A passage is any string of ``width`` bytes. Texts are parsed into phrases at
triggers: a trigger is the place with the smallest rolling hash among those of a
passage, so equal passages have the same trigger, wherever they are. A phrase
holds all passages with one trigger; neighbours overlap by ``width - 1`` bytes, so
that each passage lies within one phrase.

1. The parse, all phrases of the corpus, is put in the order of its suffixes: by
   phrase, then by place in the corpus. As no passage runs on into the next phrase,
   the first phrase of a suffix decides. All occurrences of a phrase but the first
   are removed whole, which leaves the dictionary.
2. Dictionary phrases that share their trigger may still share some passages. A
   suffix array of them brings equal passages together. The parse says where each
   phrase is first found, which puts equal passages in corpus order: all but the
   first are removed.

Both orders are cut by trigger, so that each part is built on its own. Within a
worker's portion of text, repeated phrases are settled on the spot and only first
occurrences are sent on, so a passage found everywhere costs one row per portion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.expressions import ROW_KEY, with_row_key
from tablesync.llm.portions import portions
from tablesync.llm.rolling import RangeHash, mixed
from tablesync.session import new_work_dir, read_table

#: Bytes under a trigger's rolling hash.
TRIGGER = 40
#: Phrases whose passages one task compares at once.
UNIT = 20_000

#: Bits of a text's hash that tell apart rows with one ``doc_id``.
_TAG_BITS = 25
_SPANS = f"{ROW_KEY[0]} long, tag long, start long, end long"


def parse(texts: list[bytes], width: int) -> dict[str, np.ndarray]:
    """The phrases of each text: ``text`` number, ``start``, number of ``passages``, and hashes of ``trigger`` and ``phrase``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    if sizes.max(initial=0) < width:
        return {name: np.zeros(0, np.uint64 if name in ("trigger", "phrase") else np.int64) for name in ("text", "start", "passages", "trigger", "phrase")}
    ranges = RangeHash(data)
    rolling = ranges.windows(TRIGGER)
    place = np.uint64(0xFFFFFFFF)
    # The least hash among the places of a passage and, in the low bits, the first place that has it.
    least, span, reach = (rolling & ~place) | np.arange(len(rolling), dtype=np.uint64), width - TRIGGER + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])

    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    starts = np.flatnonzero(ends[text] - np.arange(len(least)) >= width)
    trigger = (least[starts] & place).astype(np.int64)
    first = np.flatnonzero((np.diff(trigger, prepend=-1) != 0) | (np.diff(text[starts], prepend=-1) != 0))
    passages = np.diff(first, append=len(starts))
    start, trigger = starts[first], trigger[first]
    text = text[start]
    return {
        "text": text,
        "start": start - (ends - sizes)[text],
        "passages": passages,
        "trigger": rolling[trigger],
        # Where the trigger lies in the phrase counts, as a phrase may hold its hash twice.
        "phrase": mixed(ranges(start, start + passages + width - 1) + (trigger - start).astype(np.uint64)),
    }


def _runs(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of overlapping spans of one text begin, and the ends of those runs. Spans come in order, ends rising."""
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] > end[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return first, end[np.append(first[1:], len(start)) - 1] if len(first) else end


def _distinct(part: pa.RecordBatch) -> pa.RecordBatch:
    """The rows by key, without repeated ones."""
    keys = np.stack([part[name].to_numpy() for name in ROW_KEY])
    return part.take(pa.array(np.unique(keys, axis=1, return_index=True)[1]))


def _phrases(docs: DataFrame, width: int) -> DataFrame:
    """First occurrences of phrases per portion; later ones as finished spans, with a null phrase."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            part = _distinct(part)
            found = parse([text or b"" for text in part["text"].to_pylist()], width)
            key, tag = part[ROW_KEY[0]].to_numpy(), part["tag"].to_numpy()
            first = np.zeros(len(found["text"]), bool)
            first[np.unique(mixed(found["trigger"]) + found["phrase"], return_index=True)[1]] = True

            again = {name: column[~first] for name, column in found.items()}
            end = again["start"] + again["passages"] + width - 1
            run, ends = _runs(again["text"], again["start"], end)
            new = {name: column[first] for name, column in found.items()}
            text = np.concatenate([new["text"], again["text"][run]])
            n_new, n_runs = len(new["text"]), len(run)
            columns = [
                pa.array(np.concatenate([new["trigger"], mixed(again["start"][run].astype(np.uint64) + again["text"][run].astype(np.uint64))]).view(np.int64)),
                pa.array(np.concatenate([new["phrase"].view(np.int64), np.zeros(n_runs, np.int64)]), mask=np.arange(n_new + n_runs) >= n_new),
                pa.array(key[text]),
                # One number that sorts by start.
                pa.array(np.concatenate([new["start"], again["start"][run]]) << 32 | tag[text]),
                pa.array(np.concatenate([new["passages"], ends - again["start"][run] - width + 1]).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["trigger", "phrase", ROW_KEY[0], "place", "size"])

    return _texts(docs).mapInArrow(find, f"trigger long, phrase long, {ROW_KEY[0]} long, place long, size int")


def _texts(docs: DataFrame) -> DataFrame:
    """The texts' bytes with their row keys and ``tag``, the part of the text's hash that is sent around."""
    rows = with_row_key(docs.select("doc_id", "text"))
    return rows.select(*ROW_KEY, F.expr(f"{ROW_KEY[1]} & {2**_TAG_BITS - 1}").alias("tag"), F.col("text").cast("binary").alias("text"))


def _settle(phrases: DataFrame) -> DataFrame:
    """Spans to remove and, with their ``trigger``, first occurrences of phrases that share it with other phrases."""
    dealt = phrases.repartition("trigger")
    place = F.struct(ROW_KEY[0], "place")
    marked = dealt.withColumns({
        "first": F.first(place).over(Window.partitionBy("trigger", "phrase").orderBy(ROW_KEY[0], "place")),
        "shared": F.min("phrase").over(Window.partitionBy("trigger")) != F.max("phrase").over(Window.partitionBy("trigger")),
    })
    again = F.col("phrase").isNull() | (place > F.col("first"))
    start = F.shiftright("place", 32)
    return marked.where(again | F.col("shared")).select(
        ROW_KEY[0], F.expr(f"place & {2**_TAG_BITS - 1}").alias("tag"), start.alias("start"), (start + F.col("size")).alias("end"), F.when(~again, F.col("trigger")).alias("trigger")
    )


def suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``data`` at ``starts`` in byte order, and which of them equal the one before.

    Suffixes are compared over their first ``depth`` bytes, which all must have;
    equal ones stay in the order given.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, depth)[starts]).view(f"S{depth}").ravel()
    order = np.argsort(heads, kind="stable")
    heads = heads[order]
    return order, np.append(False, heads[1:] == heads[:-1])


def _shared_passages(width: int):
    """Within one unit of dictionary phrases, the spans of passages that occur in it at an earlier place."""

    def find(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by([(name, "ascending") for name in (ROW_KEY[0], "tag", "start")])
        texts = unit["text"].to_pylist()
        doc, tag, start = (unit[name].to_numpy() for name in (ROW_KEY[0], "tag", "start"))
        sizes = np.array([len(text) for text in texts], np.int64)
        passages = sizes - width + 1
        row = np.repeat(np.arange(len(texts)), passages)
        within = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
        order, same = suffix_array(np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(sizes) - sizes)[row] + within, width)
        place = start[row] + within
        # Places in the corpus, in the order of suffixes. Rows repeated in the input share theirs.
        at = np.stack([doc[row], tag[row], place])[:, order]
        moved = np.append(False, (at[:, 1:] != at[:, :-1]).any(axis=0))
        begins = np.flatnonzero(~same)
        passed = np.cumsum(same & moved)
        later = np.zeros(len(row), bool)
        later[order] = passed > np.repeat(passed[begins], np.diff(begins, append=len(row)))
        hit = np.flatnonzero(later)
        new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
        first, last = hit[new], hit[np.append(new[1:], len(hit)) - 1] if len(hit) else hit
        return pa.table({ROW_KEY[0]: doc[row[first]], "tag": tag[row[first]], "start": place[first], "end": place[last] + width})

    return find


def repeated_passages(docs: DataFrame, width: int = 100) -> DataFrame:
    """Spans of bytes to remove: the document's key and ``tag``, ``start`` and ``end``; they may overlap."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "passages")
    _settle(_phrases(docs, width)).write.parquet(path)
    settled = spark.read.parquet(path)
    finished = settled.where("trigger IS NULL").drop("trigger").withColumn("end", F.col("end") + (width - 1))

    keys = [ROW_KEY[0], "tag"]
    shared = settled.where("trigger IS NOT NULL")
    counts = shared.groupBy("trigger").agg(F.count("*").alias("size"))
    per_text = shared.groupBy(keys).agg(F.collect_list(F.struct("trigger", "start", "end")).alias("phrases"))
    cut = F.transform("phrases", lambda p: F.struct(p["trigger"].alias("trigger"), p["start"].alias("start"), F.substring("text", (p["start"] + 1).cast("int"), (p["end"] - p["start"] + width - 1).cast("int")).alias("text")))
    phrases = _texts(docs).join(per_text, keys).select(*keys, F.explode(cut).alias("phrase")).select(*keys, "phrase.*")
    found = _units(phrases.join(counts, "trigger"), -(-shared.count() // UNIT)).groupBy("unit").applyInArrow(_shared_passages(width), _SPANS)
    return finished.unionByName(found)


def _units(phrases: DataFrame, small_units: int) -> DataFrame:
    """Add ``unit``: the small triggers dealt to ``small_units``; of a trigger with more than ``UNIT`` phrases, each pair of blocks."""
    blocks = F.ceil(F.col("size") / UNIT).cast("int")
    own = F.pmod(F.xxhash64(ROW_KEY[0], "start"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    small = F.array(F.struct(F.lit(-1).alias("a"), F.lit(-1).alias("b")))
    dealt = phrases.withColumn("pair", F.explode(F.when(blocks > 1, pairs).otherwise(small)))
    together = F.pmod(F.xxhash64("trigger"), F.lit(max(1, small_units)))
    return dealt.withColumn("unit", F.when(F.col("pair.a") < 0, together).otherwise(F.xxhash64("trigger", "pair"))).drop("pair", "size")


def remove_repeated_passages(docs: DataFrame, width: int = 100) -> DataFrame:
    """``doc_id`` and what stays of each text without passages of ``width`` bytes that occur earlier.

    Earlier is in a smaller ``doc_id`` or before it in the same text; passages do
    not cross texts, overlap freely and are judged on the input. Columns:
    ``doc_id, n_bytes, n_removed, n_spans`` (removed stretches) and ``kept``, the
    remaining bytes. A null text is empty. A null ``doc_id`` comes first; rows
    equal in id and text count as one. Other columns are not read.
    """
    keys = [ROW_KEY[0], "tag"]
    spans = repeated_passages(docs, width).groupBy(keys).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            kept, removed, runs = [], [], []
            for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                text, at, pieces, n = text or b"", 0, [], 0
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if start > at or not n:
                        pieces.append(text[at:start])
                        n += 1
                    at = max(at, end)
                pieces.append(text[at:])
                kept.append(b"".join(pieces))
                removed.append(len(text) - len(kept[-1]))
                runs.append(n)
            sizes = [a + len(b) for a, b in zip(removed, kept, strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = _texts(docs).join(spans, keys, "left")
    doc_id = F.when(F.col(ROW_KEY[0]) != -(2**63), F.col(ROW_KEY[0])).alias("doc_id")
    return rows.select(doc_id, "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """What repeated 100-byte passages take from every document, with a checksum of what stays."""
    found = remove_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
