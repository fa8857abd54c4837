"""Near-duplicate documents: groups linked by the similarity of their word shingles.

1. Every text gets HyperMinHash registers. Texts with equal shingle sets are one
   class from here on.
2. Registers are compared in bands: classes that agree in a band are candidates.
   Their similarity is estimated from all registers, corrected for chance
   agreement. Estimates well below the threshold end here.
3. Classes that remain connected form clusters. Within a cluster, links are
   confirmed on the full shingle sets, and connected classes make a component.

No step lists the pairs of a group. A group that is too large for one task is
cut into blocks. Each block is compared within itself and with a few members that
every block gets, the pivots. Members connected with the same pivot need no
comparison among themselves; only those left over are compared with the whole
group, so that no link is lost. Among near copies few are left over, and the work
grows with the group, not with its square. The chance that a pair at the threshold shares no band is 3e-5 at a
similarity of 0.8 and 2e-7 at 0.85.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.expressions import ROW_KEY, join_per_key, with_key_total, with_row_key
from tablesync.llm.portions import portions
from tablesync.llm.shingles import estimated_similarity, registers, set_hashes, shingle_sets
from tablesync.session import cut_lineage, new_work_dir, read_table

BANDS, BAND_REGISTERS = 20, 4
#: An estimate may be this much lower than the true similarity: over four standard errors at 0.8.
ESTIMATE_MARGIN = 0.18
#: Members of a group that one task compares, and the shingles that they hold on average.
BLOCK, MEMBER_SHINGLES = 1024, 2048
#: Pivots of a group in blocks, on average, and the members it needs for each.
PIVOTS, PIVOT_MEMBERS = 16, 64

_LINKS = "group long, blocks int, node long, to long, pivot long"


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``n_shingles``, the class ``node`` (null without words) and its ``registers``, per row key."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            shingles, sizes = shingle_sets([text or b"" for text in part["text"].to_pylist()], words)
            empty = sizes == 0
            nodes, signs = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), BANDS * BAND_REGISTERS), np.uint16)
            if len(shingles):
                nodes[~empty] = set_hashes(shingles, sizes).view(np.int64)
                signs[~empty] = registers(shingles, sizes, BANDS * BAND_REGISTERS)
            columns = [part[0], part[1], pa.array(sizes), pa.array(nodes, mask=empty), pa.array([row.tobytes() for row in signs], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*ROW_KEY, "n_shingles", "node", "registers"])

    rows = with_row_key(docs.select("doc_id", "text")).select(*ROW_KEY, F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sign, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, n_shingles long, node long, registers binary")


def _draw(name: str, below: Column) -> Column:
    """A number from 0 to ``below`` - 1 for every node; ``name`` tells draws apart."""
    return F.pmod(F.xxhash64("node", F.lit(name)), below).cast("int")


def _first_units(members: DataFrame) -> DataFrame:
    """Deal ``members`` (``group, node, n, size``) into units: whole groups, or blocks with all pivots."""
    members = members.select("group", "node", "n", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    pivots = F.least(F.lit(PIVOTS), F.floor(F.col("n") / PIVOT_MEMBERS))
    is_pivot = (F.col("blocks") > 1) & (_draw("pivot", F.col("n")) < pivots)
    block = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_draw("block", F.col("blocks"))))
    dealt = members.select("group", "blocks", "node", is_pivot.alias("is_pivot"), F.explode(block).alias("block"))
    return dealt.withColumn("unit", F.xxhash64("group", "block")).drop("block")


def _last_units(found: DataFrame) -> DataFrame:
    """Deal the members that the first units left open: with each other, and with all members that are settled.

    ``found`` has all members of the groups in blocks. Settled are those connected
    with the pivot that most members of their group are connected with.
    """
    followers = found.where("pivot IS NOT NULL").groupBy("group", "pivot").agg(F.count("*").alias("followers"))
    main = followers.groupBy("group").agg(F.max_by("pivot", F.struct("followers", "pivot")).alias("main"))
    settled = F.coalesce(F.col("pivot") == F.col("main"), F.lit(False))
    members = join_per_key(found, main, "group", ["node"], "left").groupBy("group", "node").agg(F.max(settled).alias("settled"), F.first("blocks").alias("blocks"))

    def blocks_of(some: Column) -> Column:
        return F.ceil(F.count_if(some) * F.first("blocks") / F.count("*")).cast("int")

    sizes = members.groupBy("group").agg(blocks_of(~F.col("settled")).alias("open"), blocks_of(F.col("settled")).alias("done")).where("open > 0")
    members = join_per_key(members.drop("blocks"), sizes, "group", ["node"])
    own_open, own_done = _draw("open", F.col("open")), _draw("done", F.col("done"))

    def pair(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))

    every_open = F.sequence(F.lit(0), F.col("open") - 1)
    among_open = F.transform(every_open, lambda other: pair("open", F.least(own_open, other), F.greatest(own_open, other)))
    every_done = F.when(F.col("done") > 0, F.sequence(F.lit(0), F.col("done") - 1)).otherwise(F.array().cast("array<int>"))
    with_done = F.transform(every_done, lambda other: pair("done", own_open, other))
    of_done = F.transform(every_open, lambda other: pair("done", other, own_done))
    units = F.when(F.col("settled"), of_done).otherwise(F.concat(among_open, with_done))
    dealt = members.select("group", F.lit(1).alias("blocks"), "node", F.lit(False).alias("is_pivot"), F.explode(units).alias("part"))
    return dealt.withColumn("unit", F.xxhash64("group", "part")).drop("part")


def _group_links(members: DataFrame, attach: Callable[[DataFrame], DataFrame], link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links (``node, to``) that connect all members of a group that ``link`` connects, directly or through others.

    ``members`` has ``group, node``, the group's number of members ``n`` and its
    ``size``, which is higher for long texts. ``attach`` adds what ``link`` compares.
    """
    found = cut_lineage(attach(_first_units(members)).groupBy("unit").applyInArrow(link, _LINKS))
    links, in_blocks = found.select("node", "to"), found.where("blocks > 1")
    if in_blocks.isEmpty():
        return links
    return links.unionByName(attach(_last_units(in_blocks)).groupBy("unit").applyInArrow(link, _LINKS).select("node", "to"))


def _components(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label items 0 to n - 1; ``neighbours(i, others)`` says which of the others are linked with i."""
    label, left = np.full(n, -1), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        label[start], queue = start, [start]
        while queue and len(left):
            found = neighbours(queue.pop(), left)
            label[left[found]] = start
            queue += left[found].tolist()
            left = left[~found]
    return label


def _links(unit: pa.Table, label: np.ndarray) -> pa.Table:
    """Members with the smallest node and the smallest pivot, if any, of their component.

    Of a group in one unit, only members that are linked with a smaller one are told.
    """
    nodes, pivots = unit["node"].to_numpy(), np.flatnonzero(unit["is_pivot"].to_numpy())
    none = np.iinfo(np.int64).max
    least, pivot = np.full((2, len(nodes)), none)
    np.minimum.at(least, label, nodes)
    np.minimum.at(pivot, label[pivots], nodes[pivots])
    to, pivot = least[label], pivot[label]
    told = (to != nodes) | (unit["blocks"].to_numpy() > 1)
    columns = [unit["group"].to_numpy()[told], unit["blocks"].to_numpy()[told], nodes[told], to[told], pa.array(pivot[told], mask=pivot[told] == none)]
    return pa.table(columns, ["group", "blocks", "node", "to", "pivot"])


def _likely_links(similarity: float):
    def link(unit: pa.Table) -> pa.Table:
        nodes, sizes = unit["node"].to_numpy(), unit["n_shingles"].to_numpy()
        signs = np.frombuffer(b"".join(unit["registers"].to_pylist()), np.uint16).reshape(len(nodes), -1)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            # The correction for chance only lowers an estimate.
            close = (signs[others] == signs[i]).mean(axis=1) >= similarity - ESTIMATE_MARGIN
            some = others[close]
            close[close] = estimated_similarity(signs[i], signs[some], sizes[i], sizes[some]) >= similarity - ESTIMATE_MARGIN
            return close

        return _links(unit, _components(len(nodes), near))

    return link


def _exact_links(words: int, similarity: float):
    percent = round(similarity * 100)

    def link(unit: pa.Table) -> pa.Table:
        nodes = unit["node"].to_numpy()
        sets = [shingle_sets(part["text"].to_pylist(), words) for part in portions(unit.to_batches(), "text")]
        shingles, sizes = (np.concatenate(parts) for parts in zip(*sets, strict=True))
        _, shingles = np.unique(shingles, return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(int(shingles.max(initial=0)) + 1, np.int32)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            own = shingles[bounds[i] : bounds[i + 1]]
            marked[own] = 1
            reach = np.repeat(bounds[others] - (np.cumsum(sizes[others]) - sizes[others]), sizes[others])
            shared = np.add.reduceat(marked[shingles[reach + np.arange(len(reach))]], np.cumsum(sizes[others]) - sizes[others])
            marked[own] = 0
            return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

        return _links(unit, _components(len(nodes), near))

    return link


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``node`` has one link, to a node without links of its own."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("links")), F.struct(F.col("to").alias("end"), F.lit(0).alias("links")))).alias("e"))
    ends = ends.groupBy("e.end").agg(F.sum("e.links").alias("links"), F.min("e.links").alias("least"))
    return ends.where("links > 1 OR links = 1 AND least = 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``node, to``): the smallest node that it is connected with.

    Alternating star contraction: each round hangs a node's neighbours on the
    smallest of them, until every component is one star.
    """
    edges = cut_lineage(links.where("node != to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        large = with_key_total(both, "node", ["to"], "least", F.min("to"), F.min).where(F.col("to") > F.col("node"))
        large = large.select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        small = with_key_total(large, "node", ["to"], "least", F.min("to"), F.min)
        small = small.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(small.select("node", F.col("least").alias("to")))
        edges = cut_lineage(small.where("node != to").distinct())
    return edges.select("node", F.col("to").alias("component")).unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The row key, ``doc_id, n_shingles, component_id`` and ``kept`` of every row of ``docs``.

    A component holds the documents connected by links of at least ``similarity``
    between the sets of ``words``-word shingles; its id is its smallest ``doc_id``.
    Texts that are null or have no words are linked with nothing. A null
    ``doc_id`` counts as the smallest and gives a null ``component_id``. Rows that
    share a ``doc_id`` are linked by their texts alone. ``kept`` marks the first row of
    each component; rows without a link are all marked.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "signatures")
    _signatures(docs, words).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct(*ROW_KEY)).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )

    # Classes that share a band's registers with another class.
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("registers", b * BAND_REGISTERS * 2 + 1, F.lit(BAND_REGISTERS * 2))))
    banded = classes.select("node", F.explode(band).alias("band"))
    members = with_key_total(banded, "band", ["node"], "n", F.count("*"), F.sum).where("n > 1").select(F.col("band").alias("group"), "node", "n", F.col("n").alias("size"))
    compared = classes.select("node", "n_shingles", "registers")
    likely = _group_links(members, lambda units: units.join(compared, "node"), _likely_links(similarity))

    clusters = connected_components(likely).withColumnRenamed("component", "group").join(classes.select("node", "n_shingles", "first.*"), "node")
    sizes = clusters.groupBy("group").agg(F.count("*").alias("n"), F.greatest(F.count("*"), F.sum("n_shingles") / MEMBER_SHINGLES).alias("size"))
    texts = with_row_key(docs.select("doc_id", "text")).select(*ROW_KEY, F.col("text").cast("binary").alias("text")).dropDuplicates(ROW_KEY)
    compared = clusters.select("node", *ROW_KEY)
    members = join_per_key(clusters, sizes, "group", ["node"])
    exact = _group_links(members, lambda units: units.join(compared, "node").join(texts, ROW_KEY), _exact_links(words, similarity))

    # The first row of every class' component, found per class; its rows, of which there may be many, are named last.
    firsts = classes.select("node", "first")
    linked = connected_components(exact).join(firsts, "node")
    lowest = with_key_total(linked, "component", ["node"], "lowest", F.min("first"), F.min)
    lowest = firsts.join(lowest.select("node", "lowest"), "node", "left").select("node", F.coalesce("lowest", "first").alias("lowest"))
    own = F.struct(*ROW_KEY)
    named = join_per_key(signed.drop("registers"), lowest, "node", ROW_KEY, "left").withColumn("lowest", F.coalesce("lowest", own))
    ids = {"doc_id": F.col(ROW_KEY[0]), "component_id": F.col(f"lowest.{ROW_KEY[0]}")}
    doc_id, component_id = (F.when(key != -(2**63), key).alias(name) for name, key in ids.items())
    return named.select(*ROW_KEY, doc_id, "n_shingles", component_id, (own == F.col("lowest")).alias("kept"))


def keep_one_per_group(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the first document of each group of near-duplicates, with all its columns.

    Documents without near-duplicates stay. Of rows equal in id and text, one stays.
    """
    kept = near_duplicates(docs, words, similarity).where("kept").select(*ROW_KEY)
    return with_row_key(docs).join(kept, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).drop(*ROW_KEY)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, by three-word shingles and a similarity of 0.85."""
    found = near_duplicates(read_table(spark, root, "documents"), words=3, similarity=0.85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
