"""Exact nearest-neighbour search on binary codes by multi-index hashing (Norouzi et al., 2014).

Each code is split into m segments, and each segment is the key of an index. Codes that differ in
fewer than m(r + 1) bits differ in at most r bits in some segment. The search therefore increments
the radius r, computes the full distance to every candidate, and finishes a query once its k-th
distance is below m(r + 1).

Each index is partitioned into cells by key prefix. A query is routed only to the cells within its
radius, and large cells are split into blocks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import prepare_for_python_udf
from ledgerloom.llm.joins import checkpoint_and_broadcast_if_small
from ledgerloom.llm.words import concat_ranges
from ledgerloom.operators.ranking import top_n_per_group
from ledgerloom.sources.scratch import checkpoint_with_metrics, stage

_CELL_KEYS = ["segment", "prefix"]
_NEIGHBOURS_TYPE = "array<struct<distance int, id bigint>>"
_MAX_PAIRS_PER_BATCH = 2_000_000


def binarize_by_sign(vector_column: str, bits: int) -> Column:
    """Encode a vector's first ``bits`` components as a binary code, with 1 for positive values.

    Missing, null and NaN components map to 0. A null vector returns null.
    """

    def to_hex_digit(offset: Column) -> Column:
        values = [
            F.nanvl(F.get(vector_column, offset + bit), F.lit(0)) for bit in range(4)
        ]
        return F.hex(
            sum(F.when(x > 0, 8 >> bit).otherwise(0) for bit, x in enumerate(values))
        )

    digits = F.transform(F.sequence(F.lit(0), F.lit(bits - 1), F.lit(4)), to_hex_digit)
    return F.when(F.col(vector_column).isNotNull(), F.unhex(F.array_join(digits, "")))


@dataclass(frozen=True)
class _IndexLayout:
    segments: int
    segment_bits: int
    prefix_bits: int
    block_rows: int


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    bits: int,
    k: int = 10,
    segment_bits: int | None = None,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows: ``query_id``, ``rank``, ``id``, ``distance``.

    Both inputs need an ``id`` and a binary ``code`` of ``bits`` bits. Ranks start at 1, ordered by
    Hamming distance and then id; a query that is in the corpus matches itself. Segment width (8, 16
    or 32 bits) defaults to roughly log2 of the corpus size and affects only performance.

    In both inputs, rows with a null id or a null or wrong-length code are ignored, and duplicates
    are dropped. If the corpus has fewer than ``k`` rows, all are returned. If either input is
    empty, the result is empty.
    """

    def select_valid_rows(df: DataFrame) -> DataFrame:
        df = df.select(F.col("id").cast("bigint"), "code")
        return df.filter(
            F.col("id").isNotNull() & (F.length("code") * 8 == bits)
        ).distinct()

    # Only the k smallest ids per code can be returned. Identical query codes are searched once.
    entries = top_n_per_group(select_valid_rows(corpus), ["code"], ["id"], k).drop(
        "place"
    )
    entries, metrics = checkpoint_with_metrics(entries, size=F.count("*"))
    layout = _layout(bits, metrics["size"], segment_bits, block_rows)
    index = prepare_for_python_udf(stage(_build_blocks(entries, layout, 0, "entries")))
    effective_k = min(k, metrics["size"])
    bound = F.coalesce(
        F.get("best", effective_k - 1)["distance"], F.lit(bits if effective_k else 0)
    )

    finished = []
    pending = (
        select_valid_rows(queries)
        .select("code", F.array().cast(_NEIGHBOURS_TYPE).alias("best"))
        .distinct()
    )
    for radius in range(layout.segment_bits + 1):
        query_blocks = _build_blocks(
            pending.select("code", bound.alias("bound")), layout, radius, "queries"
        )
        candidates = _probe(index.join(query_blocks, _CELL_KEYS), layout, radius, k)
        merged = F.array_sort(F.array_union("best", F.coalesce("found", "best")))
        state = pending.join(candidates, "code", "left").withColumn(
            "best", F.slice(merged, 1, k)
        )
        state = state.select(
            "code", "best", (bound < layout.segments * (radius + 1)).alias("done")
        )
        state, metrics = checkpoint_with_metrics(
            state, pending=F.count_if(~F.col("done"))
        )
        finished.append(state.filter("done"))
        pending = state.filter("not done")
        if not metrics["pending"]:
            break

    neighbours = reduce(DataFrame.union, finished)
    results = (
        select_valid_rows(queries)
        .withColumnRenamed("id", "query_id")
        .join(neighbours, "code")
    )
    ranked = results.select("query_id", F.posexplode("best"))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.id", "col.distance"
    )


def _layout(
    bits: int, num_rows: int, segment_bits: int | None, block_rows: int
) -> _IndexLayout:
    widths = [w for w in (8, 16, 32) if bits % w == 0 and segment_bits in (w, None)]
    if not widths:
        raise ValueError(f"codes of {bits} bits cannot be cut into such segments")
    width = min(widths, key=lambda w: abs(w - num_rows.bit_length()))
    return _IndexLayout(
        bits // width,
        width,
        min(width, (num_rows // block_rows).bit_length()),
        block_rows,
    )


def _build_blocks(
    df: DataFrame, layout: _IndexLayout, radius: int, output_column: str
) -> DataFrame:
    """Replicate rows to the cells within ``radius`` of each segment and group them into blocks."""
    width = layout.segment_bits // 8
    key = F.conv(
        F.hex(F.substring("code", F.col("segment") * width + 1, width)), 16, 10
    )
    prefix = F.shiftright(key.cast("bigint"), layout.segment_bits - layout.prefix_bits)
    masks = np.concatenate(
        [_generate_bit_masks(layout.prefix_bits, count) for count in range(radius + 1)]
    )
    cell_rows = (
        df.withColumn("segment", F.explode(F.lit(list(range(layout.segments)))))
        .withColumn("flip", F.explode(F.lit(masks.tolist())))
        .withColumn("prefix", prefix.bitwiseXOR(F.col("flip")))
    )
    block_counts = cell_rows.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / layout.block_rows).alias("parts")
    )
    block_id = F.pmod(F.xxhash64("code"), F.col("parts")).alias("part")
    row_list = F.collect_list(F.struct(*df.columns)).alias(output_column)
    return (
        cell_rows.join(checkpoint_and_broadcast_if_small(block_counts), _CELL_KEYS)
        .groupBy(*_CELL_KEYS, block_id)
        .agg(row_list)
        .drop("part")
    )


def _probe(
    block_pairs: DataFrame, layout: _IndexLayout, radius: int, k: int
) -> DataFrame:
    """Find each query code's k nearest rows among those with a segment ``radius`` bits away."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                segment, prefix = (batch[name][row].as_py() for name in _CELL_KEYS)
                block = _IndexBlock(
                    batch["entries"][row].values, layout, segment, prefix
                )
                queries = batch["queries"][row].values
                step = 1 + _MAX_PAIRS_PER_BATCH // len(block.ids)
                for start in range(0, len(queries), step):
                    yield block.search(queries[start : start + step], radius, k)

    distance_window = Window.partitionBy("code").orderBy("distance", "id")
    return (
        block_pairs.mapInArrow(search_batches, "code binary, distance int, id bigint")
        .withColumn("place", F.dense_rank().over(distance_window))
        .filter(F.col("place") <= k)
        .groupBy("code")
        .agg(F.collect_set(F.struct("distance", "id")).alias("found"))
    )


class _IndexBlock:
    """One block of a segment's index, with rows sorted by segment key."""

    def __init__(
        self, entries: pa.StructArray, layout: _IndexLayout, segment: int, prefix: int
    ):
        self._layout = layout
        self._segment = segment
        self._prefix = prefix
        codes = self._segments_of(entries)
        order = np.argsort(codes[:, segment])
        self.ids = entries.field("id").to_numpy()[order]
        self._codes = codes[order]
        self._keys, self._starts, self._counts = np.unique(
            self._codes[:, segment].astype(np.int64),
            return_index=True,
            return_counts=True,
        )

    def search(self, queries: pa.StructArray, radius: int, k: int) -> pa.RecordBatch:
        codes = self._segments_of(queries)
        query_idx, buckets = self._buckets_at(
            codes[:, self._segment].astype(np.int64), radius
        )
        row_idx = concat_ranges(self._starts[buckets], self._counts[buckets])
        query_idx = np.repeat(query_idx, self._counts[buckets])
        distances = np.bitwise_count(codes[query_idx] ^ self._codes[row_idx]).sum(
            axis=1, dtype=np.int32
        )

        hits = np.flatnonzero(distances <= queries.field("bound").to_numpy()[query_idx])
        hits = hits[
            np.lexsort((self.ids[row_idx[hits]], distances[hits], query_idx[hits]))
        ]
        top_k = hits[
            np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits]) < k
        ]
        columns = [
            queries.field("code").take(query_idx[top_k]),
            distances[top_k],
            self.ids[row_idx[top_k]],
        ]
        return pa.record_batch(columns, ["code", "distance", "id"])

    def _buckets_at(self, keys: np.ndarray, radius: int) -> np.ndarray:
        """Return the (query, bucket) index pairs whose keys differ in exactly ``radius`` bits."""
        suffix_bits = self._layout.segment_bits - self._layout.prefix_bits
        keys_in_cell = self._prefix << suffix_bits | keys & (1 << suffix_bits) - 1
        remaining_flips = radius - np.bitwise_count(keys ^ keys_in_cell).astype(
            np.int64
        )
        pairs = []
        for flips in np.unique(remaining_flips).tolist():
            query_idx = np.flatnonzero(remaining_flips == flips)
            if math.comb(suffix_bits, flips) < len(self._keys):
                probes = keys_in_cell[query_idx, None] ^ _generate_bit_masks(
                    suffix_bits, flips
                )
                positions = np.searchsorted(self._keys, probes).clip(
                    max=len(self._keys) - 1
                )
                hits = np.nonzero(self._keys[positions] == probes)
                pairs.append([query_idx[hits[0]], positions[hits]])
            else:
                # There are at least as many probes as keys in the block, so scan its keys instead.
                hits = np.nonzero(
                    np.bitwise_count(keys[query_idx, None] ^ self._keys) == radius
                )
                pairs.append([query_idx[hits[0]], hits[1]])
        return np.concatenate(pairs, axis=1)

    def _segments_of(self, rows: pa.StructArray) -> np.ndarray:
        data = b"".join(rows.field("code").to_pylist())
        width = self._layout.segment_bits // 8
        return (
            np.frombuffer(data, f">u{width}").astype(f"u{width}").reshape(len(rows), -1)
        )


def _generate_bit_masks(bits: int, set_bits: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``set_bits`` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << i for i in range(bits)], set_bits)), np.int64
    )
