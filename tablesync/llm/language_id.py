"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

A page's visible text gives a likelihood per language, learned from labelled
documents. To it come the language that the markup declares, weighed by how
often such a declaration is right, and the page's address: languages of a host
are counted over all its pages and smoothed towards its domain, that towards its
suffix, and that towards all pages. All counts are grouped aggregations over
whole tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.expressions import small_side
from tablesync.llm.portions import portions
from tablesync.session import new_work_dir, read_table

#: Byte triples are counted in so many buckets, which bounds a language's model.
BUCKETS = 1 << 15
#: Neighbouring triples overlap, so each counts as this share of an independent observation.
TRIPLE_WEIGHT = 1 / 3
#: Pages that a parent level (domain, suffix, all) counts for in a child's prior.
PRIOR_PAGES = 5.0

_HIDDEN = re.compile(rb"<(?:(!--)|(script|style|nav|noscript)\b)", re.IGNORECASE)
_CLOSING = {name: re.compile(rb"</%s\s*>" % name, re.IGNORECASE) for name in (b"script", b"style", b"nav", b"noscript")} | {b"!--": re.compile(b"-->")}
_TAG = re.compile(rb"<[^>]*>")
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _triples(text: bytes) -> np.ndarray:
    """The buckets of all byte triples of a text; anything but letters counts as a space."""
    data = np.frombuffer(b" " + text.translate(_LOWER) + b" ", np.uint8).astype(np.uint32)
    data = data[np.append(True, (data[1:] != 0x20) | (data[:-1] != 0x20))]
    return ((data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def visible_text(html: bytes) -> bytes:
    """A page's text without markup, scripts, styles, comments and navigation.

    What is opened but never closed counts as text. The time taken is in proportion to the page.
    """
    kept, at, place, unclosed = [], 0, 0, set()
    while opening := _HIDDEN.search(html, place):
        name, place = (opening[1] or opening[2]).lower(), opening.end()
        closing = None if name in unclosed else _CLOSING[name].search(html, place)
        if closing:
            kept.append(html[at : opening.start()])
            at = place = closing.end()
        else:
            unclosed.add(name)  # nor is any later one
    text = b" ".join([*kept, html[at:]])
    last = text.rfind(b">") + 1
    return _TAG.sub(b" ", text[:last]) + text[last:]


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (``text, lang``) and, per language and bucket, the log probability of a triple.

    Rows without a language or a text take no part. The model has ``BUCKETS``
    numbers for each language, whatever the number of documents.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in portions(batches, "text"):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                totals[lang] += np.bincount(_triples(text), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("binary").alias("text"))
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    model = np.full((len(languages), BUCKETS), 0.5)
    model[[languages.index(lang) for lang in counts["lang"]], counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    return languages, np.log(model / model.sum(axis=1, keepdims=True))


def _normal(scores: Column) -> Column:
    """Probabilities from logarithms that lack a common term."""
    weights = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _sums(array: str, size: int) -> Column:
    return F.array(*[F.sum(F.get(F.col(array), F.lit(i))) for i in range(size)])


def _smoothed(counts: str, parent: str) -> Column:
    """A level's shares of languages, with the parent's shares counting for ``PRIOR_PAGES`` pages."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + PRIOR_PAGES
    return F.zip_with(counts, parent, lambda n, p: (n + PRIOR_PAGES * p) / total)


def text_evidence(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``page_id``, its address' ``suffix, domain, host``, the ``declared`` language and a log likelihood per language."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "html"):
            scores = [(model[:, _triples(visible_text(html or b""))].sum(axis=1) * TRIPLE_WEIGHT).tolist() for html in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(scores, pa.list_(pa.float64()))], [*part.schema.names[:5], "scores"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split("host", r"\.")
    root = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*", 0)
    declared = F.lower(F.regexp_extract(root, r"""(?i)\slang\s*=\s*["']?([A-Za-z]{2,8})""", 1))
    rows = pages.select("page_id", host.alias("host"), declared.alias("declared"), F.col("html").cast("binary").alias("html"))
    rows = rows.select("page_id", F.element_at(labels, -1).alias("suffix"), F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".").alias("domain"), "host", "declared", "html")
    return rows.mapInArrow(score, f"page_id {pages.schema['page_id'].dataType.simpleString()}, suffix string, domain string, host string, declared string, scores array<double>")


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every row of ``pages`` (``page_id, url, html``), learned from ``docs`` (``text, lang``).

    Columns: ``page_id, lang, confidence`` (its probability), ``text_lang`` (by text
    alone) and ``declared`` (empty if the markup names none). A page without text
    is judged by its other evidence; null addresses share one empty host. Null and
    repeated ids are carried over. Without any labelled document there is no
    language to choose, and ``lang`` is null. Other columns are not read.
    """
    spark = pages.sparkSession
    languages, model = train(docs)
    path = new_work_dir(spark, "page-evidence")
    text_evidence(pages, languages, model).write.parquet(path)
    n = len(languages)
    if not n:
        return spark.read.parquet(path).select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("string").alias("text_lang"), "declared")
    pages = spark.read.parquet(path).withColumn("by_text", _normal(F.col("scores")))

    hosts = pages.groupBy("suffix", "domain", "host").agg(_sums("by_text", n).alias("host_n"))
    domains = hosts.groupBy("suffix", "domain").agg(_sums("host_n", n).alias("domain_n"))
    suffixes = domains.groupBy("suffix").agg(_sums("domain_n", n).alias("suffix_n"))
    overall = np.array([x or 0.0 for x in suffixes.agg(_sums("suffix_n", n)).first()[0]]) + 1
    overall = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])
    priors = suffixes.withColumn("suffix_p", _smoothed("suffix_n", overall)).join(domains, "suffix")
    priors = priors.withColumn("domain_p", _smoothed("domain_n", F.col("suffix_p"))).join(hosts, ["suffix", "domain"])
    priors = priors.select("host", _smoothed("host_n", F.col("domain_p")).alias("prior"))

    # How often pages of each language carry a declaration.
    declared = pages.groupBy("declared").agg(_sums("by_text", n).alias("declared_n"))
    totals = declared.agg(_sums("declared_n", n), F.count("*")).first()
    pages_of, kinds = [x or 0.0 for x in totals[0]], totals[1]
    rates = F.array(*[F.log((F.get(F.col("declared_n"), F.lit(i)) + 0.5) / (pages_of[i] + 0.5 * max(1, kinds))) for i in range(n)])
    rates = small_side(declared.select("declared", rates.alias("rates")))

    joined = pages.join(rates, "declared").join(priors, "host")
    together = F.zip_with(F.zip_with("scores", "rates", lambda a, b: a + b), "prior", lambda a, p: a + F.log(p))
    names = F.array(*[F.lit(lang) for lang in languages])
    found = joined.withColumn("probabilities", _normal(together))

    def best(column: str) -> Column:
        return F.get(names, F.array_position(column, F.array_max(column)).cast("int") - 1)

    return found.select("page_id", best("probabilities").alias("lang"), F.array_max("probabilities").alias("confidence"), best("by_text").alias("text_lang"), "declared")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, with models from all documents."""
    return identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))
