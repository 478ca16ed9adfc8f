"""Scalable connected components, computed with DataFrame joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponworks.llm.tables import prepare_lookup, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``root``, the smallest ID in its component.

    ``edges_df`` has two non-null ID columns. Each vertex takes its smallest neighbour as its
    parent. Each iteration redirects parent edges to the grandparent and all other edges to the
    parents of their endpoints, until convergence (Liu and Tarjan, 2019). This halves path lengths,
    never increases the edge count, and never collects an adjacency list.
    """
    edges_df = _canonicalize_edges(edges_df, edges_df[0], edges_df[1], F.lit(True))
    while not edges_df.filter("moved").isEmpty():
        parents_df = prepare_lookup(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "beyond"), "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        edges_df = _canonicalize_edges(
            joined_df,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("beyond", "low"),
            ~is_parent_edge | F.col("beyond").isNotNull(),
        )
    return edges_df.select(F.col("high").alias("doc_id"), F.col("low").alias("root"))


def component_members(edges_df: DataFrame) -> DataFrame:
    """Return every ``doc_id`` connected to another, including roots, with its root as ``group``."""
    non_roots_df = connected_components(edges_df).toDF("doc_id", "group")
    return non_roots_df.union(non_roots_df.select("group", "group").distinct())


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return materialize(
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(changed).alias("moved"))
    )
