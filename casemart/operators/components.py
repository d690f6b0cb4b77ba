"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the lowest-ranked node in its neighborhood. This removes a constant
fraction of the nodes regardless of graph topology, so even a long chain needs only a logarithmic
number of passes, each over less data than the last. Contraction creates high-degree nodes, so
every pass computes node degrees and salts the joins on nodes with too many edges for one task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from casemart.operators import skew
from casemart.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
)

# The initial passes rank nodes by id. Callers tend to link a group to its minimum id, and such a
# star then contracts in one pass, whereas random ranks would only halve it.
_PASSES_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges`` (``source``, ``target``; both bigint).

    Each component is labeled with an arbitrary one of its nodes. ``edges`` is read twice.
    """
    return materialize_result(
        edges.sparkSession, lambda: _label_components(edges), "components"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    previous_passes = []
    while True:
        parents = materialize(
            _select_parent_nodes(edges, len(previous_passes)), "moves"
        )
        hot_keys = skew.heaviest(parents.select(xxhash64("node"), "degree"))
        parents = parents.select("node", "parent")
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, parents, hot_keys), "edges"
        )
        if not edge_count:
            break
        previous_passes.append((parents, hot_keys))

    labels = parents.toDF("node", "component")
    for parents, hot_keys in reversed(previous_passes):
        parent_labels = labels.toDF("parent", "component")
        joined_df = skew.salted_join(
            parents, parent_labels, ["parent"], "left", hot=hot_keys
        )
        labels = joined_df.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _select_parent_nodes(edges: DataFrame, pass_index: int) -> DataFrame:
    def rank_node(endpoint_col: str) -> Column:
        rank = (
            col(endpoint_col)
            if pass_index < _PASSES_BY_ID
            else xxhash64(endpoint_col, lit(pass_index))
        )
        return struct(rank.alias("draw"), col(endpoint_col).alias("node"))

    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(rank_node("source"), rank_node("target")).alias("ticket"),
    )
    return candidates.groupBy("node").agg(
        min_by("ticket.node", "ticket.draw").alias("parent"), count("*").alias("degree")
    )


def _contract_edges(
    edges: DataFrame, parents: DataFrame, hot_keys: Mapping[int, float]
) -> DataFrame:
    edges = edges.select("source", "target")
    for endpoint_col, parent_col in (("source", "one"), ("target", "other")):
        edges = skew.salted_join(
            edges, parents.toDF(endpoint_col, parent_col), [endpoint_col], hot=hot_keys
        )
    return (
        edges.where("one != other")
        .selectExpr("least(one, other) as source", "greatest(one, other) as target")
        .distinct()
    )
