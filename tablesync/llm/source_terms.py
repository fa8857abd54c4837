"""How the sources of each language differ in the words that they use.

Words are counted through the chunks between white space, in lower case and
without other characters at their ends. Every portion of documents is reduced to
its distinct chunks, each chunk of the whole corpus is split into terms once, and
its terms are joined back to its counts. Whether a term is in enough documents
mostly follows from the counts of its chunks alone: documents are only told apart
for terms where it does not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.portions import portions
from tablesync.llm.token_keys import string_array, text_bytes
from tablesync.session import read_table
from tablesync.sources.tables import written

#: A term: ASCII letters and all characters beyond ASCII.
TERM = r"([^\x00-\x40\x5B-\x60\x7B-\x7F]+)"
#: Documents that must hold a term.
MIN_DOCS = 30
#: What every term's count is raised by.
SMOOTHING = 5
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000
#: Shares that are compared at once, and terms at least: every block gives a row per pair of sources.
BLOCK_CELLS, BLOCK_TERMS = 100_000, 64

#: Bytes of text whose chunks are counted together.
PORTION_BYTES = 8 << 20

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LOWER = np.array([ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256)], np.uint8)
_IN_TERM = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts in a row that hold a term, from their first term to their last, and the text of each."""
    data, offsets = text_bytes(texts)
    breaks = _SPACE[data].astype(np.int32)
    breaks[offsets[:-1][offsets[:-1] < len(data)]] += 1
    at = np.flatnonzero(_IN_TERM[data])
    chunk = np.cumsum(breaks, dtype=np.int32)[at]
    first, last = at[np.diff(chunk, prepend=-1) != 0], at[np.diff(chunk, append=-1) != 0]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[first] += 1
    edges[last + 1] -= 1
    sizes = last + 1 - first
    kept = _LOWER[data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]]
    return string_array(kept, np.cumsum(sizes) - sizes), np.searchsorted(offsets, first, side="right") - 1


def count_chunks(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per portion of documents, and language, source and chunk in it: occurrences ``n``, documents ``docs`` and their ``places``.

    ``portion`` and a place in it identify an input row. From ``min_docs`` documents on, ``places`` is left empty.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for part in portions(batches, "text", PORTION_BYTES):
            portion += 1
            chunks, text = _chunks(part["text"])
            coded, langs, sources = chunks.dictionary_encode(), part["lang"].dictionary_encode(), part["source"].dictionary_encode()
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            pair, n = np.unique((group[text] * len(coded.dictionary) + coded.indices.to_numpy()) * part.num_rows + text, return_counts=True)
            chunk, text = np.divmod(pair, part.num_rows)
            first = np.flatnonzero(np.diff(chunk, prepend=-1))
            if not len(first):
                continue
            in_docs = np.diff(first, append=len(chunk))
            few = in_docs < min_docs
            places = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(in_docs * few)]).astype(np.int32), text[np.repeat(few, in_docs)].astype(np.int32))
            group, chunk = np.divmod(chunk[first], len(coded.dictionary))
            lang, source = np.divmod(group, len(sources.dictionary))
            names = [column.dictionary.take(pa.array(codes)) for column, codes in ((langs, lang), (sources, source), (coded, chunk))]
            yield pa.RecordBatch.from_arrays([*names, pa.array(np.add.reduceat(n, first)), pa.array(in_docs), pa.repeat(portion, len(first)), places], ["lang", "source", "chunk", "n", "docs", "portion", "places"])

    return docs.mapInArrow(count, "lang string, source string, chunk string, n long, docs long, portion long, places array<int>")


def _kept_terms(counts: DataFrame, chunk_terms: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term`` of all terms that at least ``min_docs`` documents of the language hold."""
    # A term is in as many documents as its most frequent chunk at least, as all its chunks together at most.
    bounds = chunk_terms.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most")).where(F.col("most") >= min_docs)
    bounds = written(bounds, "term-bounds")
    # All chunks of a term that is left open are in fewer documents, so every count has its places.
    # The chunks on this side are few beside the counts: hashing them saves sorting the counts.
    unsure = written(bounds.where(F.col("least") < min_docs).join(chunk_terms, ["lang", "term"]).select("lang", "chunk", "term"), "open-terms")
    held = counts.select("lang", "chunk", "portion", "places").join(unsure.hint("shuffle_hash"), ["lang", "chunk"])
    documents = held.select("lang", "term", "portion", F.explode("places").alias("place")).distinct()
    enough = documents.groupBy("lang", "term").count().where(F.col("count") >= min_docs)
    return bounds.where(F.col("least") >= min_docs).select("lang", "term").unionByName(enough.select("lang", "term"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in parts of ``SCALE``, computed in whole numbers."""
    parts = (n.cast("decimal(20,0)") + F.lit(SMOOTHING).cast("decimal(10,0)")) * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", parts, total.cast("decimal(20,0)") + F.lit(SMOOTHING) * terms)


def _differences(lang: tuple, block: pa.Table) -> pa.Table:
    """Differences of all pairs of a language's sources, summed over one block of terms.

    Rows without a term hold a source's share of terms that it lacks.
    """
    base = block.filter(pc.is_null(block["term"])).sort_by("source")
    cells = block.filter(pc.is_valid(block["term"]))
    terms, sources = cells["term"].combine_chunks().dictionary_encode(), base["source"].combine_chunks()
    shares = np.repeat(base["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(cells["source"], value_set=sources).to_numpy(), terms.indices.to_numpy()] = cells["share"].to_numpy()
    n = len(sources)
    values = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    source, item = (pa.array(x) for x in np.nonzero(~np.eye(n, dtype=bool)))
    return pa.table({"lang": pa.repeat(lang[0], len(source)), "source": sources.take(source), "item": sources.take(item), "value": values[~np.eye(n, dtype=bool)]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = 50) -> DataFrame:
    """Compare the term shares of the sources of each language.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other
    source of the language, with the difference of the shares summed over all terms
    kept; part ``term`` the ``top`` terms that the source uses more than the language
    as a whole. A term is kept for a language if ``min_docs`` of its documents hold it.

    Every row is a document, also if it repeats another. A null ``text``, ``lang`` or
    ``source`` counts as empty. Sources without terms take part. An empty table gives
    no rows. Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = written(count_chunks(docs, min_docs), "chunk-counts")
    by_chunk = counts.groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
    split = by_chunk.groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs"))
    split = written(split.select("chunk", "langs", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(1)).alias("terms")), "chunk-terms")
    chunk_terms = split.select("chunk", F.inline("langs"), "terms").select("chunk", "lang", "docs", F.explode("terms").alias("term"))

    # A chunk with a term twice is joined twice, which counts every occurrence. Few chunks are left: written first, they have a size that Spark knows.
    kept = written(chunk_terms.join(_kept_terms(counts, chunk_terms, min_docs), ["lang", "term"]).select("lang", "chunk", "term"), "kept-chunks")
    found = counts.select("lang", "source", "chunk", "n").join(kept.hint("shuffle_hash"), ["lang", "chunk"])
    cells = written(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")

    groups = docs.select("lang", "source").distinct()
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = cells.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = by_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    groups = groups.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(sizes, "lang")
    blocks = F.ceil(F.least(F.col("terms") * F.col("sources") / BLOCK_CELLS, F.col("terms") / BLOCK_TERMS))
    groups = written(groups.withColumn("blocks", blocks), "source-sizes")

    shares = cells.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    return _pairs(groups, shares).unionByName(_own_terms(shares, by_lang, top))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    last = F.greatest("blocks", F.lit(1)) - 1
    base = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "source", F.lit(None).cast("string").alias("term"), absent.alias("share"))
    present = shares.select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "share")
    compared = base.unionByName(present).groupBy("lang", "block").applyInArrow(lambda key, rows: _differences((key[0].as_py(),), rows), "lang string, source string, item string, value long")
    return _ranked(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _own_terms(shares: DataFrame, by_lang: DataFrame, top: int) -> DataFrame:
    whole = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    more = shares.join(by_lang, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), (F.col("share") - whole).alias("value"))
    return _ranked(more.where(F.col("value") > 0), "term").where(F.col("rank") <= top)


def term_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the document sources of each language differ, and the terms that mark each of them."""
    return source_divergence(read_table(spark, root, "documents"))
