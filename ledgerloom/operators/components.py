"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.balancing import MIN_ROWS_TO_SPLIT, salted_join
from ledgerloom.sources.scratch import checkpoint_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``links`` is an edge list with columns ``a`` and ``b`` of any orderable type. Roots, including
    isolated nodes, are omitted from the result.
    """
    edges = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("other"),
        F.lit(True).alias("moved"),
    )
    while True:
        deduplicated = edges.groupBy("node", "other").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = checkpoint_with_metrics(
            deduplicated, edges=F.count("*"), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select("node", F.col("other").alias("root"))
        edges = _run_large_small_star(
            edges, may_be_skewed=metrics["edges"] > MIN_ROWS_TO_SPLIT
        )


def _run_large_small_star(edges: DataFrame, may_be_skewed: bool) -> DataFrame:
    """Reconnect each node's larger neighbours, then its smaller ones, to its minimum neighbour.

    Every edge points from a ``node`` to a smaller ``other`` node.
    """

    def with_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = df.groupBy(F.col("node").alias(join_key)).agg(
            F.min("other").alias("least")
        )
        if not may_be_skewed:
            return df.join(min_neighbours, join_key, "left")
        # Large-star preserves each edge's node, so the checkpointed edges give counts for both joins.
        return salted_join(
            df, min_neighbours, [join_key], "left", edges.withColumn("count", F.lit(1))
        )

    large_star = with_min_neighbour(edges, join_key="other").select(
        "node",
        F.coalesce("least", "other").alias("other"),
        F.col("least").isNotNull().alias("moved"),
    )
    is_min_neighbour = F.col("other") == F.col("least")
    return with_min_neighbour(large_star, join_key="node").select(
        F.when(is_min_neighbour, F.col("node")).otherwise(F.col("other")).alias("node"),
        F.col("least").alias("other"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
