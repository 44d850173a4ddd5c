"""Helpers for small test corpora. All test text is synthetic, including insults and chat turns."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "score",
    "label",
    "node",
    "root",
    "row",
    "features",
    "items",
    "digest",
    "stream",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze ñe éa öl".split()


def table(spark, schema, rows):
    """Build a DataFrame from tuples, adding columns that collide with internal column names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return df.coalesce(2).withColumns(extra_columns)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs, with null lang and source."""
    return table(spark, "doc_id bigint, text string, lang string, source string", rows)


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, label int", rows)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize()
        + rng.choice([".", ".", ".\n"])
        for _ in range(num_sentences)
    )
