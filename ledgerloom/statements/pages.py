"""Extract transactions from saved statement pages and account names from overview pages.

Unless the input is too small to keep all cores busy, pages are parsed in the scan stage and only
the extracted data is shuffled. Duplicate pages are therefore parsed first and deduplicated
afterwards.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.markup import has_element, normalize_whitespace, spaced_text
from ledgerloom.operators.balancing import spread
from ledgerloom.operators.ordered import position_block, running_sums
from ledgerloom.statements.layouts import LAYOUTS, Layout

_PAGE_IDS = ("pull_id", "page_no", "holder_id", "account_id", "institution")
_PAGE_BLOCK_BITS = 10


def parse_pages(pages: DataFrame, layouts: Iterable[Layout]) -> DataFrame:
    """Parse pages of the given layouts into one row each, for `statement_rows` and `skipped_rows`.

    ``candidates`` holds each table row's ``texts``, or its ``markup`` if the row is malformed.
    ``kept`` counts the valid rows. Write the result before unpacking it, since unpacking scans it
    more than once.
    """
    layouts = list(layouts)
    filtered_df = pages.filter(
        F.col("institution").isin([layout.institution for layout in layouts])
    )
    candidates = _by_layout(layouts, _parse_html_table)
    parsed_df = (
        spread(filtered_df)
        .select(*_PAGE_IDS, candidates.alias("candidates"))
        .distinct()
    )
    return parsed_df.withColumn("kept", F.array_size(_valid_row_texts()))


def statement_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the transactions for one layout, numbered from 0 across the pages of each pull."""
    offsets_df = running_sums(
        parsed_df.filter(F.col("institution") == layout.institution),
        keys=["pull_id"],
        order="page_no",
        block=position_block("page_no", _PAGE_BLOCK_BITS),
        values={"kept": F.col("kept")},
    )
    exploded_df = offsets_df.select(
        *_PAGE_IDS,
        "kept_before",
        F.posexplode(_valid_row_texts()).alias("position", "texts"),
    )
    return exploded_df.select(
        "pull_id",
        (F.col("kept_before") + F.col("position")).alias("row_no"),
        "holder_id",
        "account_id",
        "institution",
        *[
            layout.value(c, F.col("texts")[i]).alias(c)
            for i, c in enumerate(layout.columns)
        ],
    )


def skipped_rows(parsed_df: DataFrame) -> DataFrame:
    """Return malformed table rows and pages with no rows, each with the reason it was skipped."""
    candidate = F.col("candidate")
    exploded_candidates = F.posexplode_outer("candidates").alias(
        "position", "candidate"
    )
    exploded_df = parsed_df.select(*_PAGE_IDS, exploded_candidates)
    return exploded_df.filter(candidate["texts"].isNull()).select(
        *_PAGE_IDS,
        "position",
        F.when(candidate.isNull(), "no_transactions")
        .otherwise("cells")
        .alias("reason"),
        candidate["markup"].alias("markup"),
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report whether each page has a transaction table, with its valid and rejected row counts."""

    def validate_rows(layout: Layout) -> Column:
        cells = F.transform(layout.candidates(F.col("html")), layout.cells)
        return F.transform(cells, layout.is_complete)

    def count_except(excluded: bool) -> Column:
        return F.zeroifnull(F.array_size(F.array_remove("verdicts", excluded))).cast(
            "bigint"
        )

    table_found = _by_layout(
        LAYOUTS.values(),
        lambda layout: has_element(F.col("html"), "table", layout.table),
    )
    return (
        spread(pages)
        .withColumn("verdicts", _by_layout(LAYOUTS.values(), validate_rows))
        .select(
            "pull_id",
            "page_no",
            "institution",
            "account_id",
            F.coalesce(table_found, F.lit(False)).alias("table_found"),
            count_except(False).alias("kept_rows"),
            count_except(True).alias("rejected_rows"),
        )
        .distinct()
    )


def listed_accounts(overview_pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return account names from overview pages with their ID in ``accounts``, or null if unmatched."""
    join_keys = ["holder_id", "institution", "account_name"]
    elements = _by_layout(
        LAYOUTS.values(), lambda layout: layout.account_names(F.col("html"))
    )
    names = F.array_distinct(F.array_remove(F.transform(elements, spaced_text), ""))
    listed_df = (
        spread(overview_pages)
        .select(
            "holder_id",
            "institution",
            "pulled_at",
            F.explode(names).alias("account_name"),
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("page_count"),
            F.min("pulled_at").alias("first_seen"),
            F.max("pulled_at").alias("last_seen"),
        )
    )
    lookup_df = (
        accounts.withColumn("account_name", normalize_whitespace(F.col("account_name")))
        .groupBy(*join_keys)
        .agg(F.min("account_id").alias("account_id"))
    )
    return listed_df.join(lookup_df, join_keys, "left")


def _by_layout(
    layouts: Iterable[Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    """Apply ``build_expr`` with the layout for each row's institution; null if it is unknown."""
    institution = F.col("institution")
    return F.coalesce(
        *[
            F.when(institution == layout.institution, build_expr(layout))
            for layout in layouts
        ]
    )


def _parse_html_table(layout: Layout) -> Column:
    def with_cells(row: Column) -> Column:
        return F.struct(row.alias("markup"), layout.cells(row).alias("cells"))

    def parse_row(row: Column) -> Column:
        valid_row = F.struct(
            layout.texts(row["cells"]).alias("texts"), F.lit(None).alias("markup")
        )
        malformed_row = F.struct(
            F.lit(None).alias("texts"), row["markup"].alias("markup")
        )
        return F.when(layout.is_complete(row["cells"]), valid_row).otherwise(
            malformed_row
        )

    return F.transform(
        F.transform(layout.candidates(F.col("html")), with_cells), parse_row
    )


def _valid_row_texts() -> Column:
    return F.array_compact(F.col("candidates.texts"))
