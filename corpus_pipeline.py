"""From raw documents to training sequences, in five stages.

Every stage is a function of (spark, docs, root): it works on all rows of
``docs``, the Parquet table that the stage before it wrote, and returns a
DataFrame. All but the last return the columns of ``documents``. ``root`` holds
the other tables that a stage needs. :func:`run` applies the stages in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.decontamination import remove_passages
from tablesync.llm.expressions import with_own_columns
from tablesync.llm.line_dedup import drop_repeated_lines
from tablesync.llm.near_dups import keep_one_per_group
from tablesync.llm.packing import pack_documents
from tablesync.llm.pretokens import tokenizer_file
from tablesync.llm.quality import keep_good_documents
from tablesync.session import new_work_dir, read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, read_table(spark, root, "labels"))


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one holds."""
    return _counted(with_own_columns(docs, ["n_lines", "n_dropped"], drop_repeated_lines))


def different_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages; those that largely consist of them go."""
    return _counted(remove_passages(docs, read_table(spark, root, "benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", different_documents),
    ("benchmark decontamination", clean_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each written as Parquet and read again."""
    path = new_work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
