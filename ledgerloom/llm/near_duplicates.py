"""Near-duplicate detection using SuperMinHash and locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes are assigned to LSH buckets by their signature bands.
3. Each node is verified against the minimum node of each of its buckets, using the full sets. This
   is linear in the bucket size, and union-find usually leaves one group per bucket.
4. Buckets that still span several groups may contain other similar pairs. Their nodes go through a
   prefix filter, which finds every remaining link without an all-pairs comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import select_texts
from ledgerloom.llm.joins import row_key, checkpoint_and_broadcast_if_small
from ledgerloom.llm.superminhash import compute_band_keys, compute_signatures
from ledgerloom.llm.union_find import find_link_roots
from ledgerloom.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    Ragged,
    as_bytes,
    ngram_hashes,
    hash_texts,
)
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics, stage

# Number of top-ranked candidates per shingle checked in the first prefix filter pass.
_INITIAL_CANDIDATES_PER_NODE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, LSH and similarity threshold settings.

    Documents are linked when their shingle sets have a Jaccard similarity of at least ``percent``.
    With the default bands, the LSH false negative rate is about 5 in a million at 75% similarity
    and 1 in 20 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_slots: int = 4

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for each ``doc_id``.

    ``component_id`` is the minimum id in the document's connected component.

    The full text is split on ASCII whitespace with A-Z lower-cased. Text shorter than the shingle
    size forms a single shingle. Null or empty text has no shingles and is never linked. Shingles
    are compared by their 64-bit hashes.

    Rows that share a ``doc_id`` count as one document; if their texts differ, one is chosen by
    hash. Rows with a null id are omitted. Empty input returns an empty result.
    """
    return _assign_components(documents, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the minimum ``doc_id`` per group.

    All columns are preserved, and rows with a null id are kept.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = _assign_components(documents, config).filter(
        ~is_canonical | (F.col("n_rows") > 1)
    )
    duplicates = checkpoint_and_broadcast_if_small(
        duplicates.select("doc_id", "key", is_canonical.alias("is_first"))
    )
    rows = documents.select(
        "doc_id", row_key().alias("key"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(duplicates, "doc_id", "left_anti")
    if not duplicates.filter("is_first").isEmpty():
        canonical_rows = rows.join(
            duplicates.filter("is_first"), ["doc_id", "key"], "left_semi"
        )
        deduplicated = deduplicated.union(canonical_rows.dropDuplicates(["doc_id"]))
    return deduplicated.select("row.*")


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = (
        select_texts(documents)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("key", row_key())
    )
    sketches = stage(_compute_sketches(texts, config))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    representative = F.min(
        F.struct(F.col("doc_id").alias("node"), "key", "bands")
    ).alias("first")
    nodes = non_empty.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    nodes = stage(nodes.select("digest", "copies", "first.*"))

    members = _get_bucket_members(nodes)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    shingle_sets = stage(_load_shingle_sets(texts, candidate_nodes, config))
    candidate_pairs = members.select(
        F.col("node").alias("a"), F.col("centre").alias("b")
    ).filter("a != b")
    roots = checkpoint_and_broadcast_if_small(
        find_link_roots(_verify_pairs(candidate_pairs, shingle_sets, config))
    )
    roots = _merge_linked_groups(
        _find_unresolved_nodes(members, roots), shingle_sets, roots, config
    )

    digest_roots = nodes.join(roots, "node", "left").filter(
        "copies > 1 or root is not null"
    )
    digest_roots = digest_roots.select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    with_roots = sketches.join(
        checkpoint_and_broadcast_if_small(digest_roots, extra_bytes=16),
        "digest",
        "left",
    )
    return with_roots.withColumn("component_id", F.coalesce("root", "doc_id"))


def _hash_shingles(texts: pa.Array, config: SimilarityConfig) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    word_hashes = hash_texts(as_bytes(texts), WHITESPACE_SPLIT_TABLE)
    rows = map(
        np.sort, ngram_hashes(word_hashes, config.shingle_words, keep_short=True).rows()
    )
    return [np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in rows]


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and LSH band keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _hash_shingles(batch["text"], config)
            shingle_sets = Ragged.of(rows)
            band_keys = compute_band_keys(
                compute_signatures(shingle_sets, config.bands * config.band_slots),
                config.bands,
            )
            bands = Ragged(
                band_keys.ravel(), np.full(len(rows), config.bands)
            ).to_arrow()
            digests = [xxhash.xxh3_128_digest(row) for row in rows]
            columns = {
                "n_shingles": shingle_sets.sizes,
                "digest": digests,
                "bands": bands,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"], **columns}
            )

    schema = "doc_id bigint, key bigint, n_shingles bigint, digest binary, bands array<bigint>"
    selected_sketch = F.max(F.struct("key", "n_shingles", "digest", "bands")).alias(
        "chosen"
    )
    by_id = texts.mapInArrow(sketch_batches, schema).groupBy("doc_id")
    return by_id.agg(selected_sketch, F.count("*").alias("n_rows")).select(
        "doc_id", "n_rows", "chosen.*"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, with the bucket's ``size`` and minimum (``centre``)."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    min_node = F.min("node").alias("centre")
    size = F.count("*").alias("size")
    buckets = node_buckets.groupBy("bucket").agg(min_node, size)
    return stage(
        node_buckets.join(
            checkpoint_and_broadcast_if_small(buckets.filter("size > 1")), "bucket"
        )
    )


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for ``nodes``. Rereading the text is cheaper than storing all sets."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = Ragged.of(_hash_shingles(batch["text"], config))
            yield pa.record_batch(
                {"node": batch["doc_id"], "shingles": shingle_sets.to_arrow()}
            )

    node_keys = checkpoint_and_broadcast_if_small(
        nodes.select(F.col("node").alias("doc_id"), "key")
    )
    node_texts = texts.join(node_keys, ["doc_id", "key"], "left_semi").distinct()
    return node_texts.mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold.

    The higher-degree node should be ``b``.
    """
    sizes = [F.size(name).cast("bigint") for name in ("ours", "theirs")]
    overlap = F.size(F.array_intersect("ours", "theirs")).cast("bigint")
    return (
        shingle_sets.toDF("a", "ours")
        .join(checkpoint_and_broadcast_if_small(pairs.distinct()), "a")
        .join(shingle_sets.toDF("b", "theirs"), "b")
        .filter(config.reached_by(overlap, *sizes))
        .select("a", "b")
    )


def _add_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("group", F.coalesce("root", "node")).drop("root")


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes in buckets that have unverified pairs and span multiple groups."""
    candidates = _add_group(members.filter("size > 2"), roots)
    buckets = candidates.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    return (
        candidates.join(
            checkpoint_and_broadcast_if_small(buckets.filter("mixed")), "bucket"
        )
        .select("node")
        .distinct()
    )


def _merge_linked_groups(
    nodes: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find all remaining links between ``nodes`` and merge the groups they connect."""
    prefixes = _build_prefix_index(
        shingle_sets.join(checkpoint_and_broadcast_if_small(nodes), "node"),
        roots,
        config,
    )
    for limit in (_INITIAL_CANDIDATES_PER_NODE, None):
        prefixes, minority_count = _find_cross_group_prefixes(prefixes, roots, config)
        if not minority_count:
            break
        overlap_margin = (100 + config.percent) * F.col(
            "rest"
        ) - config.percent * F.col("size")
        order_by = [overlap_margin.desc(), "node"]
        candidates = (
            top_n_per_group(prefixes, ["shingle"], order_by, limit)
            if limit
            else prefixes
        )
        left, right = F.col("ours"), F.col("theirs")
        max_overlap = F.least(left["rest"], right["rest"])
        pairs = (
            checkpoint_and_broadcast_if_small(
                prefixes.filter("outsider").select(
                    "shingle", F.struct("*").alias("ours")
                ),
                64,
            )
            .join(
                candidates.select("shingle", F.struct("*").alias("theirs")), "shingle"
            )
            .filter(left["group"] != right["group"])
            .filter(config.reached_by(max_overlap, left["size"], right["size"]))
            .select(left["node"].alias("a"), right["node"].alias("b"))
        )
        roots = checkpoint_and_broadcast_if_small(
            find_link_roots(_verify_pairs(pairs, shingle_sets, config).union(roots))
        )
    return roots


def _build_prefix_index(
    shingle_sets: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index the shingles that could be the rarest one a set shares with a match in another group.

    Shingles that occur in only one group cannot link groups and are skipped. ``rest`` counts the
    remaining shingles in rarest-first order, including the current one, so it is an upper bound on
    the overlap (Xiao et al., 2008).
    """
    size = F.size("shingles").cast("bigint").alias("size")
    tokens = _add_group(shingle_sets, roots).select(
        "node", "group", size, F.explode("shingles")
    )
    tokens = tokens.withColumnRenamed("col", "shingle")
    is_cross_group = (F.min("group") < F.max("group")).alias("spread")
    counts = (
        tokens.groupBy("shingle")
        .agg(F.count("*").alias("count"), is_cross_group)
        .filter("spread")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return checkpoint(
        tokens.join(checkpoint_and_broadcast_if_small(counts.drop("spread")), "shingle")
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("rest") >= config.percent * F.col("size"))
    )


def _find_cross_group_prefixes(
    prefixes: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the prefix entries that could still link groups, and the number of minority entries.

    A minority entry, flagged ``outsider``, is not in the group with the most entries for its
    shingle. Every new link involves one, so members of a large duplicate group are never compared
    with each other.
    """
    entries = prefixes.select("shingle", "node", "size", "rest")
    bounds = entries.groupBy("shingle").agg(
        F.min("size").alias("least"), F.max("rest").alias("most")
    )
    can_link = config.reached_by(F.least("rest", "most"), F.col("size"), F.col("least"))
    candidates = _add_group(
        entries.join(checkpoint_and_broadcast_if_small(bounds), "shingle").filter(
            can_link
        ),
        roots,
    )
    majority_groups = (
        candidates.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("main"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    is_minority = (F.col("group") != F.col("main")).alias("outsider")
    flagged = candidates.join(
        checkpoint_and_broadcast_if_small(majority_groups), "shingle"
    ).select(*entries.columns, "group", is_minority)
    cross_group_prefixes, metrics = checkpoint_with_metrics(
        flagged, outsiders=F.count_if("outsider")
    )
    return cross_group_prefixes, metrics["outsiders"]
