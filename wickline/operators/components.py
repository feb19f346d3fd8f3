"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge
in about log n steps, the edge count never grows, and no adjacency list is collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wickline.operators.skew import skew_join
from wickline.session import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_join(edges, grandparents, ["parent"], "node", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    reparented_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return (
        skew_join(edges, _get_min_parents(edges), ["node"], "parent")
        .select(reparented_node.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "end")
    )
    is_violation = (F.max("as_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's root, the minimum node, as ``parent``."""
    node_columns = pairs.columns
    directed_edges = pairs.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("parent")
    )
    edges = materialize(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
