"""Iterative graph checks: parent chain resolution and connected components.

Both algorithms shorten paths geometrically, so they converge in a logarithmic number of iterations.
Each iteration is checkpointed to shared storage to truncate lineage and tolerate executor loss.
A checkpoint is deleted once the next one has been written.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.functions.text import ascii_lower
from layerwarden.operators.skew import skew_aware_join
from layerwarden.session import IterationCheckpointer


def _checkpoint_iteration(
    checkpointer: IterationCheckpointer, df: DataFrame, condition: Column
) -> tuple[DataFrame, int, int]:
    """Checkpoint ``df`` and return it with its row count and the count matching ``condition``."""
    observation = Observation()
    checkpointed_df = checkpointer.store(
        df.observe(
            observation,
            F.count("*").alias("rows"),
            F.count_if(condition).alias("counted"),
        )
    )
    return checkpointed_df, observation.get["rows"], observation.get["counted"]


def resolve_parent_chains(
    nodes: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Resolve each node's top-level ancestor. ``nodes`` must have one row per non-null id.

    ``chain_status`` is 'rooted' (ends at a node with no parent), 'dangling' (ends at a node whose
    parent is unknown) or 'cycle' (never ends). ``top_id`` is the last node in the chain, and
    ``depth`` is the number of edges to it.

    Uses pointer jumping: each iteration advances a node to its target's current target. If an
    iteration resolves no nodes, only cycles remain, because in an acyclic chain the unresolved
    node closest to the end would have been resolved.
    """
    is_unresolved = F.col("status").isNull()
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    state, _, unresolved_count = _checkpoint_iteration(
        checkpointer,
        nodes.select(
            col(node_col).alias("node"),
            col(node_col).alias("top"),
            F.lit(0).cast("bigint").alias("depth"),
            col(parent_col).alias("target"),
            F.when(col(parent_col).isNull(), "rooted").alias("status"),
        ),
        is_unresolved,
    )
    prev_unresolved_count = None
    while unresolved_count and unresolved_count != prev_unresolved_count:
        targets_df = state.select(
            F.col("node").alias("target"), F.struct("*").alias("ahead")
        )
        target_state = F.col("ahead")
        advanced_df = skew_aware_join(
            state.filter(is_unresolved),
            targets_df,
            ["target"],
            row_bound=unresolved_count,
        ).select(
            "node",
            F.coalesce(target_state["top"], "top").alias("top"),
            (F.col("depth") + F.coalesce(target_state["depth"] + 1, F.lit(0))).alias(
                "depth"
            ),
            target_state["target"].alias("target"),
            F.when(target_state.isNull(), "dangling")
            .otherwise(target_state["status"])
            .alias("status"),
        )
        prev_unresolved_count = unresolved_count
        state, _, unresolved_count = _checkpoint_iteration(
            checkpointer,
            state.filter(~is_unresolved).unionByName(advanced_df),
            is_unresolved,
        )
    return state.select(
        F.col("node").alias(node_col),
        F.coalesce("status", F.lit("cycle")).alias("chain_status"),
        F.when(~is_unresolved, F.col("top")).alias("top_id"),
        F.when(~is_unresolved, F.col("depth")).alias("depth"),
    )


def _run_star_iteration(edges: DataFrame, edge_count: int) -> DataFrame:
    """Run one small-star and one large-star step on edges directed from ``high`` to ``low``."""
    high = F.col("high")
    low = F.col("low")
    min_neighbor = F.col("least")

    def get_min_neighbors(df: DataFrame, key_alias: str) -> DataFrame:
        return df.groupBy(high.alias(key_alias)).agg(F.min(low).alias("least"))

    # Small-star: connect each node's smaller neighbors to its minimum neighbor.
    small_star_df = skew_aware_join(
        edges, get_min_neighbors(edges, "high"), ["high"], "inner", edge_count
    ).select(
        F.when(low == min_neighbor, high).otherwise(low).alias("high"),
        min_neighbor.alias("low"),
        (low != min_neighbor).alias("moved"),
    )
    # Large-star: connect each node's larger neighbors to its minimum neighbor.
    return (
        skew_aware_join(
            small_star_df,
            get_min_neighbors(small_star_df, "low"),
            ["low"],
            "left",
            edge_count,
        )
        .groupBy(high, F.coalesce(min_neighbor, low).alias("low"))
        .agg(F.max(F.col("moved") | min_neighbor.isNotNull()).alias("moved"))
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list. Returns ``node``, ``group_id``
    (the minimum node id) and ``group_size`` for nodes with at least one edge to another node.

    Edges are rewired until each component is a star around its minimum node, as in Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never increases.
    """
    endpoints = [col(name) for name in edge_list.columns]
    checkpointer = IterationCheckpointer(edge_list.sparkSession)
    edges, edge_count, changed_count = _checkpoint_iteration(
        checkpointer,
        edge_list.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        ).filter(F.col("high") != F.col("low")),
        F.lit(True),
    )
    while changed_count:
        edges, edge_count, changed_count = _checkpoint_iteration(
            checkpointer, _run_star_iteration(edges, edge_count), F.col("moved")
        )

    members = edges.select(F.col("high").alias("node"), F.col("low").alias("group_id"))
    components = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    return components.select(F.col("group_id").alias("node"), "*").unionByName(
        skew_aware_join(members, components, ["group_id"], "inner", edge_count)
    )


def group_duplicate_entities(
    entities: DataFrame, entity_col: str, identifiers: Mapping[str, Collection[str]]
) -> DataFrame:
    """Group entities that share an identifier, directly or transitively.

    ``identifiers`` maps each identifier column to its placeholder values, which never match, just
    like null and ''. Padding and ASCII case are ignored. Entities that share a value are linked
    only to the minimum entity id, so a frequent value adds one edge per entity, not one per pair.
    """

    def normalize_identifier(name: str) -> Column:
        value = ascii_lower(F.trim(col(name)))
        placeholders = [ascii_lower(F.lit(text)) for text in ["", *identifiers[name]]]
        return F.when(~value.isin(placeholders), value).alias(name)

    identifiers_df, identifier_count, _ = _checkpoint_iteration(
        IterationCheckpointer(entities.sparkSession),
        entities.select(
            col(entity_col).alias("_node"), *map(normalize_identifier, identifiers)
        )
        .unpivot("_node", None, "kind", "value")
        .dropna(),
        F.lit(True),
    )
    shared_values_df = (
        identifiers_df.groupBy("kind", "value")
        .agg(F.min("_node").alias("_least"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = skew_aware_join(
        identifiers_df, shared_values_df, ["kind", "value"], "inner", identifier_count
    )
    return find_connected_components(edges.select("_node", "_least")).withColumnRenamed(
        "node", entity_col
    )
