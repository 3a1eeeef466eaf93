"""Connected components of a graph, using randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import LookupJoin, join_lookup
from stridelake.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each linked ``node`` and its ``component``, identified by a member node.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbors. The
    hash is reseeded each time, so the graph shrinks by a constant factor regardless of its shape, and even a long
    chain needs only a logarithmic number of iterations. Each iteration is materialized to shared storage.
    """
    edges_df = materialize(edges_df.where("a != b").distinct())
    leader_history = []
    while not edges_df.isEmpty():
        leaders_df = materialize(_choose_leaders(edges_df, seed=len(leader_history)))
        leader_history.append(leaders_df)
        edges_df = materialize(_contract_graph(edges_df, leaders_df))
    if not leader_history:
        return edges_df.toDF("node", "component")
    components_df = leader_history.pop()
    for leaders_df in reversed(leader_history):
        final_labels_df = components_df.toDF("component", "final")
        joined_df = join_lookup(leaders_df, final_labels_df, ["component"])
        components_df = materialize(
            joined_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components_df


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_graph(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    contracted_df = edges_df
    for endpoint in "ab":
        contracted_df = LookupJoin(edges_df, [endpoint])(
            contracted_df, leaders_df.toDF(endpoint, f"{endpoint}_leader"), "inner"
        )
    leader_columns = ("a_leader", "b_leader")
    return (
        contracted_df.select(
            F.least(*leader_columns).alias("a"), F.greatest(*leader_columns).alias("b")
        )
        .where("a != b")
        .distinct()
    )
