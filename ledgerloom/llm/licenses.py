"""Licence text detection using diagonal voting.

Document word n-grams are joined to template n-grams by hash. Each hit votes for its diagonal: the
document position minus the template position. An exact copy puts all its votes on one diagonal,
while insertions and deletions shift votes to nearby ones. Nearby diagonals are therefore merged,
and regions with enough votes are aligned against the template.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.batches import select_texts
from ledgerloom.llm.joins import row_key, checkpoint_and_broadcast_if_small
from ledgerloom.llm.license_templates import TEMPLATES, Template
from ledgerloom.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Ragged,
    as_bytes,
    count_words,
    ngram_hashes,
    hash_texts,
    hash_words,
    split_words,
)

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)}
)


class _Span(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    similarity: float


class _Pattern(NamedTuple):
    """A tokenized template with its maximum ``edits`` and minimum ``votes``.

    Each edit breaks up to ``gram_words`` n-grams, so ``edits`` is capped to leave one intact.
    """

    label: str
    words: list[bytes]
    gram_words: int
    edits: int
    votes: int

    @classmethod
    def of(cls, template: Template, ngram_size: int) -> "_Pattern":
        words = split_words(template.text.encode(), PUNCTUATION_SPLIT_TABLE)
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        ngram_size = min(ngram_size, len(words))
        ngram_count = len(words) - ngram_size + 1
        max_edits = min(
            int(template.tolerance * len(words)), (ngram_count - 1) // ngram_size
        )
        return cls(
            template.label,
            words,
            ngram_size,
            max_edits,
            ngram_count - max_edits * ngram_size,
        )


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` of template matches for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each
    span has zero-based ``start`` and exclusive ``end`` word offsets, the ``template`` index, its
    ``label``, and a ``similarity`` of 1 minus the edits per template word. All exact-template
    matches are reported. Among overlapping fuzzy matches only the most similar is kept, with ties
    going to the earliest.

    Texts are never truncated; null or empty text has no words and no spans. Rows with null or
    duplicate ids are scanned independently, and empty input returns an empty result.
    """
    patterns = [_Pattern.of(template, ngram_size) for template in templates]
    texts = select_texts(documents).withColumn("key", row_key())
    hits = _extract_document_ngrams(
        texts, {pattern.gram_words for pattern in patterns}
    ).join(
        checkpoint_and_broadcast_if_small(
            _extract_template_ngrams(documents.sparkSession, patterns)
        ),
        "gram",
    )
    regions = checkpoint_and_broadcast_if_small(
        _find_candidate_regions(hits), extra_bytes=48 * F.size("regions")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = as_bytes(batch["text"])
            word_counts = count_words(text_bytes, PUNCTUATION_SPLIT_TABLE)
            spans = [
                (
                    _verify_spans(
                        split_words(text, PUNCTUATION_SPLIT_TABLE), candidates, patterns
                    )
                    if candidates
                    else []
                )
                for text, candidates in zip(text_bytes, batch["regions"].to_pylist())
            ]
            yield pa.record_batch(
                [batch["doc_id"], word_counts, spans], schema=_SCAN_RESULT_SCHEMA
            )

    return texts.join(regions, "key", "left").mapInArrow(
        verify_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )


def _extract_document_ngrams(texts: DataFrame, ngram_sizes: set[int]) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_hashes = hash_texts(as_bytes(batch["text"]), PUNCTUATION_SPLIT_TABLE)
            for ngram_size in ngram_sizes:
                ngrams = ngram_hashes(word_hashes, ngram_size).to_arrow()
                yield pa.record_batch({"key": batch["key"], "grams": ngrams})

    doc_ngrams = texts.mapInArrow(hash_batches, "key bigint, grams array<bigint>")
    return doc_ngrams.select("key", F.posexplode("grams").alias("position", "gram"))


def _extract_template_ngrams(
    spark: SparkSession, patterns: list[_Pattern]
) -> DataFrame:
    rows = []
    for template_index, pattern in enumerate(patterns):
        ngrams = ngram_hashes(
            Ragged.of([hash_words(pattern.words)]), pattern.gram_words
        )
        for offset, ngram in enumerate(ngrams.values.view(np.int64).tolist()):
            rows.append((ngram, template_index, offset, pattern.edits, pattern.votes))
    columns = ["gram", "template", "offset", "edits", "needed"]
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, 5).T), columns)
    )


def _find_candidate_regions(hits: DataFrame) -> DataFrame:
    """Return each document's runs of nearby diagonals that meet the template's vote threshold."""
    keys = ["key", "template", "edits", "needed"]
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    window = Window.partitionBy(*keys).orderBy("diagonal")
    starts_new_run = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits")
    return (
        hits.groupBy(*keys, diagonal)
        .agg(F.count("*").alias("votes"))
        .repartition("key")
        .withColumn("apart", starts_new_run)
        .withColumn("run", F.count_if("apart").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
            F.sum("votes"),
        )
        .where(F.col("sum(votes)") >= F.col("needed"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("template", "low", "high")).alias("regions"))
    )


def _verify_spans(
    words: list[bytes], regions: list[dict], patterns: list[_Pattern]
) -> list:
    exact_spans, fuzzy_spans = [], []
    for region in regions:
        template_index = region["template"]
        pattern = patterns[template_index]
        offset = max(0, region["low"] - pattern.edits)
        passage = words[offset : region["high"] + len(pattern.words) + pattern.edits]
        if pattern.edits:
            for start, end, distance in _find_alignments(passage, pattern):
                similarity = 1 - distance / len(pattern.words)
                bounds = offset + start, offset + end
                fuzzy_spans.append(
                    _Span(*bounds, template_index, pattern.label, similarity)
                )
        elif passage == pattern.words:
            exact_spans.append(
                _Span(offset, offset + len(passage), template_index, pattern.label, 1.0)
            )

    covered = np.zeros(len(words), bool)
    selected_spans = []
    for span in sorted(
        fuzzy_spans, key=lambda span: (-span.similarity, span.start, -span.end)
    ):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected_spans.append(span)
    return sorted(exact_spans + selected_spans)


def _find_alignments(
    passage: list[bytes], pattern: _Pattern
) -> Iterator[tuple[int, int, int]]:
    """Find approximate matches within the pattern's edit limit using Sellers' algorithm.

    Returns the start, end and edit distance of the best match at each matching end position.
    """
    passage_hashes = hash_words(passage)
    # Each cell encodes cost * `cost_unit` + alignment start, so taking a minimum tracks both.
    cost_unit = len(passage_hashes) + 1
    dp_row = np.arange(cost_unit)
    insertion_costs = dp_row * cost_unit
    for word_hash in hash_words(pattern.words):
        substitution_costs = dp_row[:-1] + (passage_hashes != word_hash) * cost_unit
        dp_row = dp_row + cost_unit
        dp_row[1:] = np.minimum(dp_row[1:], substitution_costs)
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    distances, starts = np.divmod(dp_row, cost_unit)
    ends = np.flatnonzero(distances <= pattern.edits)
    return zip(starts[ends].tolist(), ends.tolist(), distances[ends].tolist())
