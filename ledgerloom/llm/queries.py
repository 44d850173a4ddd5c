"""Queries that apply the operators to the corpus tables, each taking ``(spark, data_dir)``."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.encoding import WordEncoder
from ledgerloom.llm.hamming_search import find_nearest_codes, binarize_by_sign
from ledgerloom.llm.learning import is_held_out
from ledgerloom.llm.license_templates import NAME_TEMPLATES
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.near_duplicates import group_near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.token_counts import UnigramModel, count_tokens
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.llm.warc_reader import read_warc
from ledgerloom.llm.warc_writer import PAGE_ID_FIELD, write_warc
from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources import filesystem
from ledgerloom.sources.scratch import checkpoint, new_scratch_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return ``doc_id`` and the given column as ``label``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def _select_predictions(scores: DataFrame) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(score_toxicity(documents, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(documents, training_labels(spark, data_dir, "quality"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by sign-bit Hamming distance for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    num_bits = 32 * math.ceil(
        (vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1) / 32
    )
    codes = vectors.select(
        F.col("vec_id").alias("id"),
        binarize_by_sign("embedding", num_bits).alias("code"),
    )
    neighbors = find_nearest_codes(codes.filter(F.col("id") % 20 == 0), codes, num_bits)
    return neighbors.withColumnRenamed("id", "vec_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer."""
    model = UnigramModel.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's common license mentions, detected licenses and best match score."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    spans = F.col("spans")
    name_spans = F.filter(spans, lambda span: span["template"] < len(NAME_TEMPLATES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("bigint").alias("n_base"),
        F.array_min(name_spans["start"]).alias("first_word"),
        F.array_max(name_spans["start"]).alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["similarity"]), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count and highest-coverage item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return find_contamination(documents, benchmark).select(
        "doc_id",
        top_leak.isNotNull().alias("contaminated"),
        F.size("leaks").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        F.coalesce(top_leak["coverage"], F.lit(0.0)).alias("coverage"),
        F.zeroifnull(F.array_size(top_leak["tiles"])).alias("n_tiles"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for the full documents table."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in 2,048-token sequences, with a CRC32 replacing its ids."""
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(documents, path, end_id=0, encoder=WordEncoder)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through temporary WARC archives and return each record's metadata."""
    scratch_dir = new_scratch_path(spark, "warc")
    filesystem.make_temporary_folder(spark, scratch_dir)
    write_warc(read_table(spark, data_dir, "pages"), f"{scratch_dir}/archives")

    fields = F.col("fields")
    records = read_warc(spark, f"{scratch_dir}/archives").select(
        fields[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("holder"),
    )
    records = checkpoint(records)
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    payloads = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = salted_join(revisits, payloads, ["holder"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "holder"
    )
