"""Connected components of linked ids, using per-partition union-find and merging the forests."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.sources.scratch import checkpoint_with_metrics

# Limits each task's union-find forest to about 100 MB.
LINKS_PER_TASK = 500_000


def find_link_roots(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the links (``a``, ``b``) to ``root``, the smallest id in its component.

    Root nodes have no row of their own in the result.
    """
    links, metrics = checkpoint_with_metrics(links, links=F.count("*"))
    num_partitions = max(1, math.ceil(metrics["links"] / links_per_task))
    forests = links.repartition(num_partitions).mapInArrow(
        _union_find_batches, "node bigint, root bigint"
    )
    return (
        forests if num_partitions == 1 else connected_components(forests.toDF("a", "b"))
    )


def _union_find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find(a), find(b)))
            if min_root != max_root:
                parents[max_root] = min_root
    nodes = list(parents)
    columns = [pa.array(nodes, pa.int64()), pa.array(map(find, nodes), pa.int64())]
    yield pa.record_batch(columns, ["node", "root"])
