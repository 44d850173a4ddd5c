"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The first four stages filter rows and leave the
columns unchanged; the last returns the position of each document chunk within a sequence.

Null or empty texts pass the toxicity filter and are dropped by the quality filter. Long texts are
scored without truncation. The near-duplicate stage also deduplicates identical rows and passes
through rows without a ``doc_id``. All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.quality import drop_low_quality
from ledgerloom.llm.queries import packing_plan, training_labels
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.toxicity import drop_toxic, fit_toxicity
from ledgerloom.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and drop those classified as low quality."""
    return drop_low_quality(docs, training_labels(spark, sf_dir, "quality"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
