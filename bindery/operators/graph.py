"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to scratch storage. This truncates the lineage, so query plans stay
small and losing an executor costs at most one iteration of work.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from bindery.operators.joins import inner_lookup, left_lookup
from bindery.scratch import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``(node, parent)`` row to its root, returning ``(node, root, hops)``.

    Nodes must be unique. A root has a null parent or no row. ``root`` and ``hops`` are null for
    nodes that are on a cycle or lead into one.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered. If an iteration resolves no nodes, no later one will, so the loop stops.
    """
    state = materialize(
        parents.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            isnotnull("parent").cast("bigint").alias("hops"),
            isnull("parent").alias("arrived"),
        ),
        "ancestors",
    )
    resolved = state.filter("arrived")
    pending = state.filter("not arrived")
    while True:
        state = materialize(
            _jump_pointers(pending, resolved.unionByName(pending)), "ancestors"
        )
        resolved = resolved.unionByName(state.filter("arrived"))
        pending = state.filter("not arrived")
        any_resolved, all_resolved = state.agg(
            bool_or("arrived"), bool_and("arrived")
        ).first()
        if all_resolved or not any_resolved:
            break
    node_roots = resolved.select("node", col("ancestor").alias("root"), "hops")
    return node_roots.unionByName(pending.select("node"), allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected ``(a, b)`` edges as ``(node, component)``.

    ``component`` is the ID of one of the component's nodes. Null endpoints are ignored.

    Each iteration merges every node into the highest-ranked node within two hops, using a new
    pseudo-random ranking, and continues on the contracted graph. Stars collapse in one iteration
    and chains shrink by a constant factor (Lacki, Mirrokni and Wlodarczyk, "Connected
    Components at Scale via Local Contractions", 2018).
    """
    single_node_edges = edges.filter(least("a", "b") == greatest("a", "b"))
    singleton_candidates = single_node_edges.select(
        coalesce("a", "b").alias("node")
    ).distinct()
    edges = materialize(_normalize_edges(edges), "edges")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        contracted = _relabel(_relabel(edges, leaders, "a"), leaders, "b")
        edges = materialize(_normalize_edges(contracted), "edges")
    components = reduce(
        lambda acc, mapping: _relabel(mapping, acc, "leader"), reversed(leader_mappings)
    )
    singletons = singleton_candidates.join(
        leader_mappings[0], "node", "left_anti"
    ).select("node", "node")
    return components.union(singletons).toDF("node", "component")


def _jump_pointers(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestor_lookup = all_nodes.toDF(
        "ancestor", "next_ancestor", "next_hops", "next_arrived"
    )
    return pending.join(ancestor_lookup, "ancestor", "left").select(
        "node",
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (col("hops") + zeroifnull("next_hops")).alias("hops"),
        coalesce("next_arrived", lit(True)).alias("arrived"),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_top_ranked(candidates: DataFrame) -> DataFrame:
        rank = struct(xxhash64(lit(seed), "leader"), "leader")
        return candidates.groupBy("node").agg(F.min(rank)["leader"].alias("leader"))

    directed_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    one_hop_leaders = select_top_ranked(
        directed_edges.select(
            "node", explode(array("node", "neighbour")).alias("leader")
        )
    )
    propagated = inner_lookup(directed_edges, one_hop_leaders, "node")
    return select_top_ranked(
        propagated.select(col("neighbour").alias("node"), "leader")
    )


def _relabel(df: DataFrame, leaders: DataFrame, column: str) -> DataFrame:
    joined = left_lookup(
        df, leaders.select("node", "leader").toDF(column, "_leader"), column
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
