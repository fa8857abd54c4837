"""Quality rules whose cutoffs keep a promise about good documents.

Fixed rules drop very short and very repetitive texts. Beyond them a document
is dropped if its junk share is over a cutoff. Cutoffs are chosen per stratum
(language) on labelled documents: only those count whose exact binomial bound
shows that at most ``max_false`` of the stratum's good documents are over them.
The confidence holds for all cutoffs of all strata together, as each is tested
at an equal part of the allowed error. A stratum with too few labels for such a
bound gets no cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.expressions import ROW_KEY, SPACE, let, small_side, with_row_key
from tablesync.session import new_work_dir, read_table

#: Junk shares that are tried as cutoffs.
CUTOFFS = (0.02, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.65, 0.8)

WINDOW_WORDS = 5


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words which the text holds twice or more."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))

    def repeated(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(ordered, lambda o: F.filter(o, lambda x, j: (F.get(o, j - 1)["h"] == x["h"]) | (F.get(o, j + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(same, lambda x: x["i"]))
        # A window adds the words up to the next repeated window's start.
        return let(starts, lambda s: F.aggregate(F.transform(s, lambda a, j: F.least(F.coalesce(F.get(s, j + 1) - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))), F.lit(0), lambda n, x: n + x))

    count = let(hashes(words), lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the row key, ``doc_id``, ``lang`` and measures of the whole text.

    ``n_words``; ``word_chars``; ``n_symbols`` of ``#*$%&|<>``; ``n_dup_lines``, lines with
    a word that repeat an earlier line; ``n_repeat_words``, words in repeated
    five-word windows; ``n_capitals``, letters A-Z. A null text has none of these.
    """
    texts = with_row_key(docs.select("doc_id", "lang", F.coalesce(F.col("text"), F.lit("")).alias("text")))
    rows = texts.withColumn("words", F.filter(F.split("text", f"[{SPACE}]+"), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(F.col("words"), _repeat_words),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_lines": F.size(F.split("text", "\n")),
    }
    return rows.select(*ROW_KEY, "doc_id", "lang", *[value.cast("long").alias(name) for name, value in measures.items()])


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def junk_share() -> Column:
    """The largest of a text's shares of symbols, of capitals and of repeated lines."""
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return F.greatest(F.col("n_symbols") / chars, F.col("n_capitals") / chars, F.col("n_dup_lines") / F.col("n_lines"))


def binomial_tail(found: Column, total: Column, share: float) -> Column:
    """The exact chance of at most ``found`` hits among ``total`` draws that each hit with chance ``share``."""
    odds = F.lit(share / (1 - share))
    start = F.struct((total * F.log1p(F.lit(-share))).alias("log"), F.exp(total * F.log1p(F.lit(-share))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((total - i + 1) / i * odds)
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    return F.when(found > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(found, F.lit(1))), start, add)["sum"]).otherwise(start["sum"])


def certified_cutoffs(measures: DataFrame, labels: DataFrame, max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """``stratum, cutoff``: per language the certified cutoff that parts bad from good documents best.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good; of several labels of a
    document the lowest counts, and null ones do not. Documents that fail the
    fixed rules take no part.
    """
    judged = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    scored = measures.where(~base_failed()).select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), junk_share().alias("junk")).join(judged, "doc_id")
    good = F.col("quality") == 1
    over = [F.count_if(kind & (F.col("junk") > cutoff)).alias(f"{name}_{i}") for i, cutoff in enumerate(CUTOFFS) for name, kind in (("good", good), ("bad", ~good))]
    counts = scored.groupBy("stratum").agg(F.count_if(good).alias("n_good"), F.count_if(~good).alias("n_bad"), *over)
    tried = F.array(*[F.struct(F.lit(cutoff).alias("cutoff"), F.col(f"good_{i}").alias("lost"), F.col(f"bad_{i}").alias("caught")) for i, cutoff in enumerate(CUTOFFS)])

    def certified(t: Column) -> Column:
        bound = F.lit(error) / (len(CUTOFFS) * F.col("n_strata"))
        return (t["lost"] < max_false * F.col("n_good")) & (t["caught"] > 0) & (binomial_tail(t["lost"], F.col("n_good"), max_false) <= bound)

    gain = F.transform(F.filter(tried, certified), lambda t: F.struct((t["caught"] / F.col("n_bad") - t["lost"] / F.col("n_good")).alias("gain"), t["cutoff"].alias("cutoff")))
    strata = counts.withColumn("n_strata", F.count("*").over(Window.partitionBy()))  # one row per stratum
    return strata.select("stratum", F.array_max(gain)["cutoff"].alias("cutoff")).where("cutoff IS NOT NULL")


def judge_quality(docs: DataFrame, labels: DataFrame, max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id, text`` and ``lang``; other columns are not read. Null
    and repeated ids are carried over, each row judged by its own text. A null
    ``lang`` is a stratum of its own. Without labels only the fixed rules apply.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "text-measures")
    text_measures(docs).write.parquet(path)
    measures = spark.read.parquet(path)
    cutoffs = small_side(certified_cutoffs(measures, labels, max_false, error))
    judged = measures.withColumn("stratum", F.coalesce("lang", F.lit(""))).join(cutoffs, "stratum", "left")
    kept = ~base_failed() & F.coalesce(junk_share() <= F.col("cutoff"), F.lit(True))
    return judged.withColumns({"base_failed": base_failed(), "kept": kept}).drop("stratum", "cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    rejected = judge_quality(docs, labels).where("NOT kept").select(*ROW_KEY).distinct()
    return with_row_key(docs).join(rejected, ROW_KEY, "left_anti").drop(*ROW_KEY)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    judged = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals")
