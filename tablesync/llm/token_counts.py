"""Token counts per document, without the tokens.

Every document is reduced to the frequencies of its pre-tokens. A worker counts
the pieces of each distinct pre-token once, joins those counts to the
frequencies and sums them per document. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.portions import portions, texts_of
from tablesync.llm.pretokens import piece_counts, tokenizer_file
from tablesync.session import read_table


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs`` under a tokenizer file.

    A null text counts as empty: no bytes, no tokens. A null or repeated
    ``doc_id`` is carried over, one result row per input row. Other columns of
    ``docs`` are not read. No begin, end or padding tokens are counted.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(tokenizer)
        for part in portions(batches, "text"):
            n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"], n_bytes, pa.array(counts.of_texts(texts_of(part, "text")))], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def context_fit(spark: SparkSession, root: str, context: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context of ``context`` tokens."""
    counted = count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
