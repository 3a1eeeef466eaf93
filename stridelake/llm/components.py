"""Connected components labelled by their minimum node ID, for graphs that are already mostly star-shaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.steps import stored
from stridelake.operators.joins import join_lookup


def find_min_reachable(edges_df: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given edges from ``node`` to a smaller ``parent``.

    Each iteration keeps a node's minimum parent, advances to that parent's own minimum parent (pointer jumping), and
    links the node's other parents to its minimum parent. The edge count never grows and path lengths halve. Stars
    already centred on their minimum node converge in one iteration.
    """
    while True:
        min_parent_df = stored(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparent_df = min_parent_df.select(
            F.col("node").alias("least"), F.col("least").alias("above")
        )
        compressed_df = join_lookup(min_parent_df, grandparent_df, ["least"]).select(
            "node",
            F.coalesce("above", "least").alias("parent"),
            F.isnotnull("above").alias("moved"),
        )
        other_parents_df = join_lookup(
            edges_df, min_parent_df, ["node"], "inner"
        ).where("parent != least")
        edges_df = stored(
            compressed_df.union(other_parents_df.select("parent", "least", F.lit(True)))
        )
        if edges_df.where("moved").isEmpty():
            return edges_df.drop("moved")
