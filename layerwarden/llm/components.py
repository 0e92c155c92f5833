"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from layerwarden.functions.columns import cols
from layerwarden.llm.frames import join_lookup
from layerwarden.session import IterationCheckpointer


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their parents (their smallest lower neighbours).

    The edge from a node to its parent keeps its ``high`` endpoint so the node stays connected.
    """
    high, low = F.col("high"), F.col("low")
    parents = edges.groupBy(high.alias("key")).agg(F.min(low).alias("parent"))
    edges = join_lookup(
        edges, high, parents, lambda match: {"above_high": match["parent"]}
    )
    edges = join_lookup(
        edges, low, parents, lambda match: {"above_low": match["parent"]}
    )
    is_parent_edge = low == F.col("above_high")
    endpoints = (
        F.when(is_parent_edge, high).otherwise(F.col("above_high")),
        F.coalesce("above_low", low),
    )
    has_moved = ~is_parent_edge | F.col("above_low").isNotNull()
    return edges.groupBy(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).agg(F.max(has_moved).alias("moved"))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots are omitted from the output. Self-loops and edges with a null endpoint are ignored. Edges
    are relinked until every component is a star, as in Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components" (2019). Each iteration halves path lengths and never
    increases the edge count. Iterations are checkpointed to shared storage, so losing an executor
    recomputes at most one of them.
    """
    endpoints = cols(edge_list.columns)
    checkpointer = IterationCheckpointer(edge_list.sparkSession)
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"),
        F.least(*endpoints).alias("low"),
        F.lit(True).alias("moved"),
    ).filter("high != low")
    while True:
        observation = Observation()
        edges = checkpointer.store(
            edges.observe(observation, F.count_if("moved").alias("moved"))
        )
        edges = edges.filter("high != low").select("high", "low")
        if not observation.get["moved"]:
            return edges.toDF("node", "root")
        edges = _relink_to_parents(edges)
