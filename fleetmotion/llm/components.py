"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmotion.llm.staging import restage, aggregate_for_skew_join
from fleetmotion.workspace import IterationCheckpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the two-column ``edges``.

    A component's root is its minimum node. The number of iterations is logarithmic in the size of
    the largest component. Each uses partial aggregations and splittable joins, so no task has to
    collect a whole component or all of a node's neighbours.
    """
    endpoint_cols = edges.columns
    checkpoint = IterationCheckpoint()
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = restage(checkpoint, directed_edges.where("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = restage(checkpoint, _small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint, if that is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1").alias("tangled")
    )
    return node_flags.where("tangled").count() == 0
