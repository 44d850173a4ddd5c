"""Debt aging returns the same result whether or not a card's rows are split into blocks."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.analysis.credit import card_debt_aging
from ledgerloom.ledger.stored import read_ledger
from ledgerloom.operators import balancing
from ledgerloom.session import changed_settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_ledger_entry,
    make_input_df,
    collect_sorted_rows,
)


@pytest.mark.parametrize("min_rows", [0, 150])
def test_aging_matches_sql_when_accounts_are_split(
    spark, medium_tables, monkeypatch, min_rows
):
    monkeypatch.setattr(balancing, "MIN_ROWS_TO_SPLIT", min_rows)
    result_df = card_debt_aging(read_ledger(spark, medium_tables))
    assert_matches_sql(result_df, medium_tables, "card_debt_aging")


@pytest.mark.parametrize("min_rows", [0, 3, 100])
def test_aging_handles_nulls_and_duplicate_rows(spark, monkeypatch, min_rows):
    monkeypatch.setattr(balancing, "MIN_ROWS_TO_SPLIT", min_rows)
    # The rows and their missing values are synthetic.
    rows = [
        make_ledger_entry(None, 5, "credit", entry_id=1),
        make_ledger_entry("2024-01-02", 5, "credit", entry_id=None),
        *[make_ledger_entry("2024-01-02", 10_000, "credit", entry_id=2)] * 2,
        make_ledger_entry("2024-01-01", -10, "credit", entry_id=3),
        make_ledger_entry("2024-01-05", -10_001, "credit", entry_id=4),
        make_ledger_entry("2024-01-03", 0, "credit", entry_id=5),
        {**make_ledger_entry("2024-01-03", 0, "credit", entry_id=6), "amount": None},
        make_ledger_entry("2024-01-03", 7, "credit", entry_id=7, account_id=None),
        make_ledger_entry("2024-01-04", 8, "credit", entry_id=8, account_id=11),
        make_ledger_entry("2024-01-04", -9, "credit", entry_id=9, account_id=12),
        make_ledger_entry("2024-01-12", 0, None, entry_id=10, account_id=None),
    ]
    expected = [
        (1, 10, None, 5, 0, 3, 0),
        (None, 10, date(2024, 1, 2), 5, 0, 3, 0),
        (2, 10, date(2024, 1, 2), 10_000, 0, 4, 3),
        (2, 10, date(2024, 1, 2), 10_000, 9_999, None, 10),
        (8, 11, date(2024, 1, 4), 8, 8, None, 8),
    ]
    assert_same_rows(
        collect_sorted_rows(
            card_debt_aging(make_input_df(spark, "ledger_history", rows))
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [make_ledger_entry("2024-01-02", 5)]])
def test_aging_is_empty_without_card_transactions(spark, rows):
    assert card_debt_aging(make_input_df(spark, "ledger_history", rows)).isEmpty()


def test_skewed_account_is_split_across_partitions_within_one_day(spark):
    ledger_df = spark.range(60_000).selectExpr(
        "id AS entry_id",
        "if(id < 55000, 7, id) AS account_id",
        "DATE '2024-01-02' AS txn_date",
        "CAST(50 AS DECIMAL(18, 2)) AS amount",
        "'credit' AS txn_type",
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        by_partition = card_debt_aging(ledger_df).groupBy(F.spark_partition_id())
        rows_per_partition = dict(
            by_partition.agg(F.count_if(F.isnull("settled_by"))).collect()
        )
    assert sum(rows_per_partition.values()) == 60_000
    assert max(rows_per_partition.values()) < 25_000
