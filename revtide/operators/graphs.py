"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is written to shared storage to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.operators.rows import union_all
from revtide.operators.skew import splittable_join
from revtide.storage.scratch import materialize
from revtide.storage.tables import create_scratch_table

# Enough for paths of a billion edges.
MAX_ITERATIONS = 30


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest of (node, parent) edges.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered. Nodes that have reached their root are no longer updated.
    """
    resolved: list[DataFrame] = []
    unresolved = edges.selectExpr(
        "node", "parent AS ancestor", "1 AS depth", "false AS at_root"
    )
    for _ in range(MAX_ITERATIONS):
        ancestor_lookup = union_all([unresolved, *resolved]).selectExpr(
            "node AS ancestor",
            "ancestor AS next",
            "depth AS further",
            "at_root AS next_is_root",
        )
        updated = materialize(
            splittable_join(
                unresolved, ancestor_lookup, ["ancestor"], "left"
            ).selectExpr(
                "node",
                "coalesce(next, ancestor) AS ancestor",
                "depth + coalesce(further, 0) AS depth",
                "coalesce(next_is_root, true) AS at_root",
            )
        )
        resolved.append(updated.filter("at_root"))
        unresolved = updated.filter("NOT at_root")
        if unresolved.isEmpty():
            return union_all(resolved).selectExpr("node", "ancestor AS root", "depth")
    raise ValueError("some links never reach a root; they must form a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected (high, low) edges with high > low.

    A component's ID is its smallest node, which has no output row of its own. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count, until every component is a star.
    """
    scratch_table = create_scratch_table(edges.sparkSession)
    edges = scratch_table.replace(edges.select("high", "low").distinct()).read()
    while True:
        edges = scratch_table.replace(_small_star(_large_star(edges))).read()
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return splittable_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    return (
        splittable_join(edges, _get_min_neighbours(edges), ["high"])
        .selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
