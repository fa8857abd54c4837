"""Order linked pages: follow next-page tokens from each listing's first page.

Each page row names its own token (NULL on the first page) and the token of the
next page. The walk from the first page stops at a NULL or unknown token or at
a page already visited; pages it never reaches are ignored.

The walk is computed by pointer doubling (list ranking) rather than one join
per page: round k knows, for every page, the page 2^k steps ahead, and extends
the set of (page, distance) pairs reached from the first page by 2^k. After
ceil(log2(pages + 1)) rounds every distance along the walk is covered; the
smallest distance at which a page appears is its position, which also ends the
walk at the first revisit. Each round is two joins; lineage is cut after every
round so retries stay cheap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import cut_lineage


def follow_chain(
    pages: DataFrame,
    group_cols: Sequence[str],
    token_col: str,
    next_col: str,
    position_col: str = "page_no",
) -> DataFrame:
    """Return (group_cols..., token_col, position_col) for every reached page, position 1-based.

    Pages are identified by (group, token); rows sharing them must be copies.
    The first page of a group is the one with a NULL token.
    """
    g = list(group_cols)
    nodes = pages.select(*g, F.col(token_col).alias("_tok"), F.col(next_col).alias("_next")).dropDuplicates(g + ["_tok"])

    # Successor edges: page -> page whose token equals this page's next token.
    src = nodes.alias("a")
    dst = nodes.select(*g, F.col("_tok").alias("_dst")).alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in g] + [F.col("a._next") == F.col("b._dst")]
    jump = src.join(dst, cond, "inner").select(*[F.col(f"a.{c}") for c in g], F.col("a._tok").alias("_src"), F.col("b._dst"))
    jump = cut_lineage(jump)

    # Reached set: first pages at distance 0.
    reached = nodes.where(F.col("_tok").isNull()).select(*g, F.col("_tok").alias("_node"), F.lit(0).cast("long").alias("_dist"))

    longest = nodes.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))
    for k in range(rounds):
        step = 1 << k
        r = reached.alias("r")
        j = jump.alias("j")
        rcond = [F.col(f"r.{c}").eqNullSafe(F.col(f"j.{c}")) for c in g] + [F.col("r._node").eqNullSafe(F.col("j._src"))]
        ahead = r.join(j, rcond, "inner").select(
            *[F.col(f"r.{c}") for c in g], F.col("j._dst").alias("_node"), (F.col("r._dist") + step).alias("_dist")
        )
        reached = reached.unionByName(ahead).groupBy(*g, "_node").agg(F.min("_dist").alias("_dist"))
        if k + 1 < rounds:
            reached = cut_lineage(reached)
            j1 = jump.alias("j1")
            j2 = jump.alias("j2")
            jcond = [F.col(f"j1.{c}").eqNullSafe(F.col(f"j2.{c}")) for c in g] + [F.col("j1._dst") == F.col("j2._src")]
            jump = cut_lineage(
                j1.join(j2, jcond, "inner").select(
                    *[F.col(f"j1.{c}") for c in g], F.col("j1._src"), F.col("j2._dst")
                )
            )
    return reached.select(*g, F.col("_node").alias(token_col), (F.col("_dist") + 1).cast("int").alias(position_col))
