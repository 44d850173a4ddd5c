"""Parse exported statement files, resolving columns from each file's header."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import split_fields, split_records
from ledgerloom.functions.text import empty_to_null
from ledgerloom.statements.institutions import (
    BANK_COLUMNS,
    BANK_MONEY,
    CARD,
    CARD_COLUMNS,
    CARD_MONEY,
)

# The declared schema of a statement file: every column is an optional string.
FILE_COLUMNS = BANK_COLUMNS | CARD_COLUMNS
_OWNER_COLUMNS = {"holder_id": "holder_id", "account_id": "account_id"}

RECORD_IDS = ("pull_id", "row_no", "holder_id", "account_id", "institution")
_FILE_IDS = ("pull_id", "holder_id", "account_id", "institution", "file")


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record after the header, with the `FILE_COLUMNS` as raw strings.

    A record is ``corrupt`` when its field count differs from the header's. Its values are then null
    and ``raw_text`` holds the original record. ``absent_money`` lists the money columns missing
    from the file. An unknown holder or account ID falls back to the CSV column of the same name,
    then to 0.
    """
    return explode_records(split_files(files_df))


def explode_records(
    split_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode `split_files` output into `parse_file_records` rows, keeping ``passthrough_cols``."""
    expected_money_cols = _columns_for_institution(
        [BANK_COLUMNS[name] for name in BANK_MONEY],
        [CARD_COLUMNS[name] for name in CARD_MONEY],
    )
    field_indexes = {
        name: (F.array_position("header", header_name) - 1).cast("int")
        for name, header_name in (FILE_COLUMNS | _OWNER_COLUMNS).items()
    }
    files_df = split_df.select(
        *_FILE_IDS,
        *passthrough_cols,
        "records",
        F.size("header").alias("width"),
        F.array_join(F.array_except(expected_money_cols, "header"), ",").alias(
            "absent_money"
        ),
        F.struct(*[index.alias(name) for name, index in field_indexes.items()]).alias(
            "index"
        ),
    )
    records_df = files_df.select(
        "*", F.posexplode("records").alias("row_no", "record")
    ).withColumns(
        {"row_no": F.col("row_no").cast("bigint"), "fields": split_fields("record")}
    )
    is_corrupt = F.size("fields") != F.col("width")

    def get_field(name: str) -> Column:
        return F.when(~is_corrupt, empty_to_null(F.get("fields", F.col("index")[name])))

    owner_ids = {
        name: F.coalesce(name, get_field(name).try_cast("bigint"), F.lit(0))
        for name in _OWNER_COLUMNS
    }
    return records_df.withColumns(owner_ids).select(
        *RECORD_IDS,
        *[get_field(name).alias(name) for name in FILE_COLUMNS],
        is_corrupt.alias("corrupt"),
        "file",
        F.when(is_corrupt, F.col("record")).alias("raw_text"),
        "absent_money",
        *passthrough_cols,
    )


def split_bank_and_card_rows(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the non-corrupt records into raw bank rows and raw card rows."""
    valid_df = records_df.filter(~F.col("corrupt"))
    is_card = F.col("institution") == CARD
    return (
        valid_df.filter(~is_card).select(*RECORD_IDS, *BANK_COLUMNS),
        valid_df.filter(is_card).select(*RECORD_IDS, *CARD_COLUMNS),
    )


def corrupt_records(records_df: DataFrame) -> DataFrame:
    """Return the corrupt records with their source file and raw text."""
    return records_df.filter("corrupt").select(*RECORD_IDS, "file", "raw_text")


def files_missing_money_columns(records_df: DataFrame) -> DataFrame:
    """Return the files that have records but are missing any of their institution's money columns."""
    return (
        records_df.filter(F.col("absent_money") != "")
        .select(*_FILE_IDS, "absent_money")
        .distinct()
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns and count its corrupt records."""
    header = F.col("header")
    expected_cols = _columns_for_institution(
        BANK_COLUMNS.values(), CARD_COLUMNS.values()
    )
    missing_cols = F.array_except(expected_cols, header)
    extra_cols = F.filter(header, lambda name: ~F.array_contains(expected_cols, name))
    corrupt_rows = F.filter(
        "records", lambda record: F.size(split_fields(record)) != F.size(header)
    )
    status = (
        F.when(F.size(header) == 0, "empty")
        .when(F.size(missing_cols) > 0, "missing_columns")
        .when(F.size(extra_cols) > 0, "extra_columns")
        .when(header != expected_cols, "reordered")
        .otherwise("ok")
    )
    return split_files(files_df).select(
        "pull_id",
        "institution",
        status.alias("status"),
        F.array_join(missing_cols, ",").alias("missing_columns"),
        F.array_join(extra_cols, ",").alias("extra_columns"),
        F.size("records").cast("bigint").alias("record_count"),
        F.size(corrupt_rows).cast("bigint").alias("corrupt_count"),
    )


def split_files(files_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate files by ``pull_id`` and split each into ``header`` fields and data ``records``."""
    if "file" not in files_df.columns:
        files_df = files_df.withColumn(
            "file", F.format_string("pull_id=%d.csv", "pull_id")
        )
    deduped_df = files_df.select(
        *_FILE_IDS, *passthrough_cols, "csv_text"
    ).dropDuplicates(["pull_id"])
    return deduped_df.withColumn(
        "lines", split_records(F.coalesce("csv_text", F.lit("")))
    ).select(
        *_FILE_IDS,
        *passthrough_cols,
        F.coalesce(split_fields(F.get("lines", 0)), F.array()).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("records"),
    )


def _columns_for_institution(
    bank_cols: Iterable[str], card_cols: Iterable[str]
) -> Column:
    return F.when(F.col("institution") == CARD, F.lit(list(card_cols))).otherwise(
        F.lit(list(bank_cols))
    )
