"""Texts rearranged for fill-in-the-middle training: a model sees what surrounds a passage before the passage.

A text is cut between words at two places that follow from its ``doc_id``. The
places are word ranks, so they have to be turned into offsets. A learned index
does this: straight segments are fitted to the offsets of all word ends, each
within a fixed error, and the error of every offset is stored in one byte. A
look-up evaluates a segment and adds the stored error, which is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.portions import portions
from tablesync.llm.token_keys import text_bytes
from tablesync.session import read_table

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Largest error of a segment: it fits one signed byte.
MAX_ERROR = 127
#: Ranks that the longest segment covers.
SEGMENT_RANKS = 4096

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class RankIndex:
    """The value at any rank of a rising sequence, from straight segments and one byte per value."""

    def __init__(self, values: np.ndarray):
        self._errors = np.zeros(len(values), np.int8)
        first = np.arange(0, len(values), SEGMENT_RANKS)
        last = np.minimum(first + SEGMENT_RANKS, len(values)) - 1
        fitted = []
        while len(first):
            sizes = last - first + 1
            at = np.cumsum(sizes) - sizes
            ranks = np.arange(sizes.sum()) + np.repeat(first - at, sizes)
            base, rise, run = values[first], values[last] - values[first], np.maximum(last - first, 1)
            steps = ranks - np.repeat(first, sizes)
            errors = values[ranks] - np.repeat(base, sizes) - steps * np.repeat(rise, sizes) // np.repeat(run, sizes)
            good = np.maximum.reduceat(np.abs(errors), at) <= MAX_ERROR
            kept = np.repeat(good, sizes)
            self._errors[ranks[kept]] = errors[kept]
            fitted.append(np.stack([first, base, rise, run])[:, good])
            # Halve the segments that miss a value by more.
            first, last = first[~good], last[~good]
            middle = (first + last) // 2
            first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
        segments = np.concatenate(fitted, axis=1) if fitted else np.zeros((4, 0), np.int64)
        self.first, self._base, self._rise, self._run = segments[:, np.argsort(segments[0])]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        predicted = self._base[segment] + (ranks - self.first[segment]) * self._rise[segment] // self._run[segment]
        return predicted + self._errors[ranks]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every text and each of its words ends, in order, and per text the rank of its start.

    A word takes the white space before it along; white space at the end of a text
    is a word of its own. The start of a text is its rank 0.
    """
    after = np.ones(len(data) + 1, bool)
    after[:-1] = _SPACE[data]
    filled = offsets[1:] > offsets[:-1]
    after[offsets[:-1]] = True
    ends = np.flatnonzero(~_SPACE[data] & after[1:]) + 1
    closing = offsets[1:][filled]
    ends = np.concatenate([ends, closing[_SPACE[data[closing - 1]]]])
    # A text's start comes after the end of the text before it, at the same offset.
    text = np.searchsorted(offsets, ends, side="left") - 1
    text = np.concatenate([text, np.arange(len(offsets) - 1)])
    ends = np.concatenate([ends, offsets[:-1]])
    order = np.lexsort((ends, text))
    return ends[order], np.searchsorted(text[order], np.arange(len(offsets)))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four random numbers of 32 bits that depend on the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange ``share`` per cent of the texts, ``suffix_first`` per cent of these with the suffix in front.

    Returns one row per input row: ``doc_id, n`` (words), ``form`` (``plain``,
    ``psm`` for prefix, suffix, middle, or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``text``. Texts that are null or empty or
    hold one of the ``marks`` stay plain. Rows with the same ``doc_id`` draw the same
    numbers, as do all with a null one. Other columns are not read.
    """
    taken = [mark.encode() for mark in marks]

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            data, offsets = text_bytes(part["text"])
            ends, start = word_ends(data, offsets)
            index, n = RankIndex(ends), np.diff(start) - 1
            doc_ids = part["doc_id"].to_pylist()
            draws = np.array([_draws(seed, i) for i in doc_ids], np.int64)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            first, second = (index[start[:-1] + cut] for cut in cuts.T)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            prefix_chars, middle_chars = chars[first] - chars[offsets[:-1]], chars[second] - chars[first]
            forms, texts, raw = [], [], data.tobytes()
            for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist(), strict=True)):
                text = raw[a:d]
                if not text or draws[i, 2] % 100 >= share or any(mark in text for mark in taken):
                    forms.append("plain")
                else:
                    prefix, suffix, middle = (mark + piece for mark, piece in zip(taken, (raw[a:b], raw[c:d], raw[b:c]), strict=True))
                    forms.append("spm" if draws[i, 3] % 100 < suffix_first else "psm")
                    text = (suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle
                texts.append(text)
            plain = np.array(forms) == "plain"
            columns = [part["doc_id"], pa.array(n), pa.array(forms), pa.array(prefix_chars, mask=plain), pa.array(middle_chars, mask=plain), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def restored_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged."""
    parts = F.split(text, "|".join(map(re.escape, marks)), -1)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(in_order, text)


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged for infilling, with checksums of the result and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    digests = [F.sha2("text", 256).alias("output_sha256"), F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
