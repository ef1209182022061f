"""Connected components of an edge table, by alternating star contraction.

Every round relinks each node to the smallest node that it knows: first its
larger neighbours (large star), then its smaller ones (small star).  Edges
never outnumber those of the input, minima are combined before the shuffle,
and a node with very many edges is split by Spark's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.staging import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Relink the neighbours of each node ``u`` to the smallest of them and ``u``.

    ``edges`` holds (u, v).  The large star looks at both directions and moves
    only neighbours above ``u``; the small star looks at neighbours below it.
    """
    if large:
        seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = seen.join(least, "u")
    if large:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        own = least.select("u", F.col("m").alias("v"))
        moved = moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    ``edges`` has two columns of one orderable type, in any direction, repeats
    and loops allowed.  Nodes without an edge to another node are not returned.
    Rows with a null end are ignored.  An empty table gives an empty result.
    """
    a, b = edges.columns[:2]
    links = staged(
        edges.select(F.least(a, b).alias("v"), F.greatest(a, b).alias("u"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .where("u <> v").select("u", "v").distinct(),
        name,
    )
    mark = None
    while True:
        links = staged(_star(_star(links, large=True), large=False), name)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component"))
            ).distinct()
        mark = now
