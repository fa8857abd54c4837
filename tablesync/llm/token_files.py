"""Token files: the ids of a corpus as canonical Huffman codes, in ascending document order.

A token file set is a folder with two Parquet tables. ``codebook`` holds the
code length of every id, which fixes the canonical code; lengths come from the
counts over the whole corpus and are limited, so that one table look-up decodes
an id. ``blocks`` holds one row per document: its codes from a 32-bit boundary
on, and the bit offset of every 256th id, where decoding can start. Its files
follow each other by ``file_no`` and are sorted by ``doc_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.huffman import Codebook, code_lengths
from tablesync.llm.portions import binary_column, portions
from tablesync.llm.pretokens import tokenizer_file
from tablesync.llm.token_ids import encode_texts
from tablesync.session import new_work_dir, read_table

#: Longest code; more only for vocabularies that need it. The decoding table has two to this power entries.
CODE_BITS = 18
#: Ids in one file of the set, on average.
FILE_IDS = 24_000_000


def _planes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each document's ids with their low bytes first, then the next ones: this compresses better."""
    ends = np.cumsum(sizes)
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    n = 2 if not raw[:, 2:].any() else 4
    parts = [raw[a:b, :n].T.tobytes() for a, b in zip(ends - sizes, ends, strict=True)]
    return pa.array(parts, pa.binary())


def _from_planes(values: list[bytes], sizes: np.ndarray) -> np.ndarray:
    out = np.zeros((int(sizes.sum()), 4), np.uint8)
    ends = np.cumsum(sizes)
    for value, a, b in zip(values, ends - sizes, ends, strict=True):
        planes = np.frombuffer(value, np.uint8).reshape(-1, b - a)
        out[a:b, : len(planes)] = planes.T
    return out.view("<u4").reshape(-1)


def _tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            ids, counts = encode_texts(tokenizer, part["text"], end_id)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts), _planes(ids, counts)], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(tokenize, "doc_id long, n_tokens long, ids binary")


def _id_counts(tokens: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for part in portions(batches, "ids"):
            found = np.bincount(_from_planes(part["ids"].to_pylist(), part["n_tokens"].to_numpy()))
            if len(found) > len(total):
                total, found = found, total
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all documents, each followed by ``end_id``, as a token file set in the new folder ``path``.

    A null or empty text is the end id alone. Rows with a null ``doc_id`` come
    first; rows that share a ``doc_id`` stay rows of their own, next to each
    other. An empty table gives a set without rows. Other columns are not read.
    """
    spark = docs.sparkSession
    _tokenize(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{path}/ids")
    tokens = spark.read.parquet(f"{path}/ids")

    # One row per vocabulary entry at most.
    counts = _id_counts(tokens).toPandas().sort_values("id")
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n, max(CODE_BITS, math.ceil(math.log2(max(2, len(ids)))) + 1))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)), "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    files = max(1, -(-int(n.sum()) // FILE_IDS))
    bounds = tokens.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files) if files > 1 else []
    bounds = np.array(bounds, np.int64)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for part in portions(batches, "ids"):
            sizes = part["n_tokens"].to_numpy()
            data, words, marks, n_marks = book.encode(_from_planes(part["ids"].to_pylist(), sizes), sizes)
            file_no = np.searchsorted(bounds, part["doc_id"].fill_null(-(2**63)).to_numpy(), side="right")
            columns = [part["doc_id"], part["n_tokens"], binary_column(data, words * 4), binary_column(marks.astype("<i8"), n_marks * 8), pa.array(file_no, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "codes", "checkpoints", "file_no"])

    coded = tokens.mapInArrow(encode, "doc_id long, n_tokens long, codes binary, checkpoints binary, file_no int")
    coded.repartitionById(files, "file_no").sortWithinPartitions("doc_id", "n_tokens", "codes").write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file set: ``doc_id, file_no, n_tokens, ids`` (little-endian unsigned 32-bit), one row per document."""
    book_rows = spark.read.parquet(f"{path}/codebook").toPandas()
    ids, lengths = book_rows["id"].to_numpy(np.int64), book_rows["bits"].to_numpy(np.int64)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(ids, lengths)
        for part in portions(batches, "codes"):
            counts = part["n_tokens"].to_numpy()
            codes, marks = part["codes"].to_pylist(), part["checkpoints"].to_pylist()
            words = np.array([len(x) // 4 for x in codes], np.int64)
            found = book.decode(np.frombuffer(b"".join(codes), ">u4"), words, counts, np.frombuffer(b"".join(marks), "<i8"))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["file_no"], part["n_tokens"], binary_column(found, counts * 4)], ["doc_id", "file_no", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, file_no int, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file set: its place in the corpus' ids, their number and a checksum, all from decoded ids."""
    rows = read_token_files(spark, path).select("doc_id", "file_no", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    # Files are in order, so a document's place is that of its file plus that within the file. There is one row per file.
    files = spark.read.parquet(f"{path}/blocks").groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file_no", (F.sum("n").over(Window.orderBy("file_no")) - F.col("n")).alias("before"))
    within = Window.partitionBy("file_no").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(before, "file_no").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return the index read back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_file_index(spark, path)
