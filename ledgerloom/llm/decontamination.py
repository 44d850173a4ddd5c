"""Detect benchmark contamination in training documents, even when passages have been reordered.

A join on seeds (word n-grams of the minimum tile length) finds candidate document-item pairs with
enough overlap. Greedy string tiling runs only on those pairs, and the fraction of the item's words
covered determines whether it leaked. Boilerplate shared by many items, such as an instruction, is
excluded from the join wherever that causes no false negatives, to avoid a many-to-many explosion.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.batches import select_texts, sanitize_text
from ledgerloom.llm.joins import (
    row_key,
    checkpoint_and_broadcast_if_small,
    drop_rejected_documents,
)
from ledgerloom.llm.tiling import find_greedy_tiles
from ledgerloom.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Ragged,
    as_bytes,
    ngram_hashes,
    hash_texts,
)
from ledgerloom.sources.scratch import checkpoint

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Seeds that occur more often than this in the benchmark are treated as boilerplate.
_MAX_RARE_SEED_FREQUENCY = 4
# Non-ASCII punctuation and spaces from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"

_TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
_LEAK_TYPE = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
)
_LEAKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "key": pa.int64(), "leaks": pa.list_(_LEAK_TYPE)}
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``leaks``, the benchmark items found in it.

    An item leaks when tiles of ``min_match`` words or more cover at least ``min_coverage`` of its
    words, ignoring case and punctuation. Each leak contains ``item_id``, ``coverage`` and
    ``tiles``. Leaks are sorted by descending coverage, then by ``item_id``.

    Texts are never truncated. Null or empty texts have no leaks, and items shorter than a tile
    never leak. Items are deduplicated. Documents with null or duplicate ids are evaluated
    independently. An empty corpus yields no rows, and an empty benchmark yields no leaks.
    """
    return _tile_documents(documents, benchmark, min_match, min_coverage, "left").drop(
        "key"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a leak, preserving all columns."""
    candidates = _tile_documents(documents, benchmark, min_match, min_coverage, "inner")
    return drop_rejected_documents(documents, candidates.where(F.size("leaks") > 0))


def _tile_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    how: str,
) -> DataFrame:
    texts = select_texts(documents).withColumn("key", row_key())
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    items = items.withColumn("key", row_key("item_id"))

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [
                (
                    _find_leaks(
                        batch["text"].slice(i, 1), doc_items, min_match, min_coverage
                    )
                    if doc_items
                    else []
                )
                for i, doc_items in enumerate(batch["items"].to_pylist())
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["key"], leaks], schema=_LEAKS_SCHEMA
            )

    pairs = checkpoint(_find_candidate_pairs(texts, items, min_match, min_coverage))
    # Keep text only for candidates, since it passes through a possible shuffle and then to Python.
    candidates = checkpoint_and_broadcast_if_small(
        pairs.select("key", F.lit(True).alias("suspect")).distinct()
    )
    candidate_text = F.when(F.col("suspect"), F.col("text")).alias("text")
    return (
        texts.join(candidates, "key", how)
        .select("doc_id", "key", candidate_text)
        .join(_group_items_by_document(pairs, items), "key", how)
        .mapInArrow(tile_batches, from_arrow_schema(_LEAKS_SCHEMA))
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Pair each document ``key`` with every ``item`` it could cover at ``min_match`` words per seed."""
    max_covered_words = F.col("count") * min_match + F.col("unindexed")
    return (
        _extract_seeds(texts, min_match)
        .select("key", "seed")
        .join(
            checkpoint_and_broadcast_if_small(
                build_seed_index(items, min_match, min_coverage)
            ),
            "seed",
        )
        .groupBy("key", "item", "n_words", "unindexed")
        .count()
        .where(max_covered_words / F.col("n_words") >= min_coverage)
        .select("key", "item")
    )


def build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seeds to items, given each item's ``key`` and ``text``.

    An item's most frequent seeds are pruned as long as the words they cover (``unindexed``) stay
    below ``min_coverage``. Every leak therefore contains at least one indexed seed.
    """
    seeds = checkpoint(
        _extract_seeds(items, min_match).withColumnRenamed("key", "item")
    )
    seed_counts = seeds.groupBy("seed").agg(F.count("*").alias("uses"))
    seeds = seeds.join(
        checkpoint_and_broadcast_if_small(
            seed_counts.where(F.col("uses") > _MAX_RARE_SEED_FREQUENCY)
        ),
        "seed",
        "left",
    )
    frequency_window = Window.partitionBy("item").orderBy(F.desc("uses"))
    cutoffs = (
        seeds.where(F.col("uses").isNotNull())
        .withColumn(
            "word", F.explode(F.sequence("position", F.col("position") + min_match - 1))
        )
        .groupBy("item", "n_words", "word")
        .agg(F.max("uses").alias("uses"))
        .withColumn("covered", F.count("*").over(frequency_window))
        .where(F.col("covered") / F.col("n_words") < min_coverage)
        .groupBy("item")
        .agg(F.min("uses").alias("cutoff"), F.max("covered").alias("covered"))
    )
    return (
        seeds.join(cutoffs, "item", "left")
        .where(~(F.col("uses") >= F.col("cutoff")).eqNullSafe(True))
        .select("seed", "item", "n_words", F.zeroifnull("covered").alias("unindexed"))
        .distinct()
    )


def _group_items_by_document(pairs: DataFrame, items: DataFrame) -> DataFrame:
    item_texts = checkpoint_and_broadcast_if_small(
        items.withColumnRenamed("key", "item"), F.octet_length("text")
    )
    item_list = F.sort_array(F.collect_list(F.struct("item_id", "text"))).alias("items")
    size_bytes = F.sum(F.octet_length("text") + 48).alias("size")
    return checkpoint_and_broadcast_if_small(
        pairs.join(item_texts, "item").groupBy("key").agg(item_list, size_bytes),
        F.col("size"),
    )


def _extract_seeds(texts: DataFrame, min_match: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch["text"])
            seeds = ngram_hashes(words, min_match).to_arrow()
            yield pa.record_batch(
                {"key": batch["key"], "n_words": words.sizes, "seeds": seeds}
            )

    seed_arrays = texts.mapInArrow(
        hash_batches, "key bigint, n_words bigint, seeds array<bigint>"
    )
    return seed_arrays.select(
        "key", "n_words", F.posexplode("seeds").alias("position", "seed")
    )


def _words(texts: pa.Array) -> Ragged:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return hash_texts(as_bytes(normalized), PUNCTUATION_SPLIT_TABLE)


def _find_leaks(
    text: pa.Array, items: list[dict], min_match: int, min_coverage: float
) -> list[dict]:
    doc_words = _words(text).values
    leaks = []
    for item, item_words in zip(
        items, _words(pa.array(item["text"] for item in items)).rows()
    ):
        tiles = find_greedy_tiles(item_words, doc_words, min_match)
        coverage = sum(tile.length for tile in tiles) / len(item_words)
        if coverage >= min_coverage:
            leaks.append(
                {"item_id": item["item_id"], "coverage": coverage, "tiles": tiles}
            )
    return sorted(leaks, key=lambda leak: -leak["coverage"])
