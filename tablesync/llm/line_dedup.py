"""Removal of lines that other documents hold already.

Only hashes of lines are moved. They are dealt to ranges of hash values and
sorted by document and position, so the first document with a line comes first
and the later ones are marked as the rows stream by. A line is dealt to several
ranges by document, so that a line found everywhere is the work of many tasks;
the few first documents of each range then meet in a second pass. What comes
back for a document is a sparse bitmap of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.expressions import ROW_KEY, let, with_row_key
from tablesync.session import read_table

#: Ranges that one line's documents are dealt to.
SPREAD = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document with lines to drop: the row key and ``dropped_lines``, a map from n to the bits of lines 64n to 64n+63."""
    text = F.translate(F.col("text"), _UPPER, _UPPER.lower())
    lines = with_row_key(docs.select("doc_id", "text")).select(*ROW_KEY, F.posexplode(_lines(text)).alias("line_no", "line"))
    line = F.btrim("line", F.lit(" \t\n\x0b\f\r"))
    keys = lines.where(F.length(line) >= min_chars).select(*ROW_KEY, "line_no", F.xxhash64(line).alias("hash"), F.hash(line).alias("check"))

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash's place in the range of all 64-bit values, moved on by the document's share of the spread.
    place = F.floor((F.col("hash") / F.lit(2.0**64) + 0.5) * ranges)
    spread = F.pmod(F.xxhash64(ROW_KEY[0]), F.lit(SPREAD))
    dealt = keys.withColumn("range_no", F.pmod(place + spread, F.lit(ranges)).cast("int")).repartitionById(ranges, "range_no")
    in_range = Window.partitionBy("range_no", "hash", "check").orderBy(ROW_KEY[0], "line_no")
    seen = dealt.withColumn("first_here", F.first(ROW_KEY[0]).over(in_range))

    # Each range's first document with a line; the first of these is the one that keeps it.
    firsts = seen.where(F.col(ROW_KEY[0]) == F.col("first_here"))
    overall = Window.partitionBy("hash", "check").orderBy(ROW_KEY[0], "line_no")
    later = firsts.withColumn("first_doc", F.first(ROW_KEY[0]).over(overall)).where(F.col(ROW_KEY[0]) > F.col("first_doc"))
    columns = [*ROW_KEY, "line_no"]
    dropped = seen.where(F.col(ROW_KEY[0]) > F.col("first_here")).select(columns).unionByName(later.select(columns))

    words = dropped.groupBy(*ROW_KEY, F.floor(F.col("line_no") / 64).cast("int").alias("word")).agg(F.expr("bit_or(shiftleft(1L, line_no % 64))").alias("bits"))
    return words.groupBy(*ROW_KEY).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped_lines"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line of at least ``min_chars`` characters that several documents hold
    stays in the one with the smallest ``doc_id`` only, each time it occurs there.
    A null or empty text is one empty line. A null ``doc_id`` counts as the
    smallest; rows with one ``doc_id`` count as one document. Other columns are
    carried over; ``n_lines`` and ``n_dropped`` replace columns of that name.
    """
    lines = _lines(F.col("text"))

    def kept(dropped: Column) -> Column:
        return F.filter(lines, lambda _, i: F.getbit(F.coalesce(F.get(dropped, F.floor(i / 64).cast("int")), F.lit(0).cast("long")), i % 64) == 0)

    marked = with_row_key(docs).join(dropped_lines(docs, min_chars), ROW_KEY, "left")
    words = F.transform(F.sequence(F.lit(0), F.floor(F.size(lines) / 64).cast("int")), lambda word: F.try_element_at("dropped_lines", word))
    n_dropped = F.aggregate(F.map_values("dropped_lines"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return marked.withColumns({
        "text": F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(let(words, kept), "\n")),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
    }).drop(*ROW_KEY, "dropped_lines")


def line_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every document, with a checksum of what stays."""
    docs = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
