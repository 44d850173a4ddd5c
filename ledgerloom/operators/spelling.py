"""Fuzzy matching of strings at edit distance 1, without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The text outside a chunk is hashed once for all of its positions, which keeps long strings cheap.
_CHUNK_LENGTH = 64


def find_single_edit_links(df: DataFrame, text_col: str, node_col: str) -> DataFrame:
    """Return edges (``a``, ``b``) connecting exactly the nodes linked by chains of single edits.

    An edit inserts, deletes or substitutes one character. Each string is keyed by its
    single-wildcard patterns: ``shop`` yields ``sh_p`` for its ``o`` and ``sh_op`` for an insertion
    before it. All strings that share a pattern are one edit apart, so linking each to one
    representative is enough. The strings must be distinct and non-empty. A pattern then matches at
    most one string per character of the alphabet, and it is shuffled as a 128-bit hash.
    """
    text = F.col(text_col)
    start = F.col("start")
    offset = F.col("offset")
    # Number of characters the wildcard covers: one for a substitution, zero for an insertion.
    width = F.col("width")
    length = _CHUNK_LENGTH - 1 + width
    chunk_starts = F.sequence(F.lit(0), F.length(text) - width, F.lit(_CHUNK_LENGTH))
    prefix = F.left(text, start)
    suffix = F.substr(text, start + length + 1)
    chunks_df = (
        df.withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn("start", F.explode(chunk_starts))
        .select(
            node_col,
            "width",
            F.substr(text, start + 1, length).alias("piece"),
            *_extend_hash(F.lit(0), F.lit(1), prefix, suffix),
        )
    )
    offsets = F.sequence(F.lit(0), F.length("piece") - width)
    chunk_prefix = F.left("piece", offset)
    chunk_suffix = F.substr("piece", offset + width + 1)
    patterns_df = chunks_df.withColumn("offset", F.explode(offsets)).select(
        node_col, *_extend_hash(F.col("high"), F.col("low"), chunk_prefix, chunk_suffix)
    )
    representative = F.min(node_col).over(Window.partitionBy("high", "low"))
    edges_df = patterns_df.select(F.col(node_col).alias("a"), representative.alias("b"))
    return edges_df.filter(F.col("a") != F.col("b"))


def _extend_hash(high: Column, low: Column, *columns: Column) -> list[Column]:
    """Extend both halves of a 128-bit hash with additional string columns."""
    return [
        F.xxhash64(high, *columns).alias("high"),
        F.xxhash64(low, *columns).alias("low"),
    ]
