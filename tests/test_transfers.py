"""Tests that own-account transfers are paired identically in small and large match groups."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.ledger import transfers
from ledgerloom.ledger.stored import read_ledger
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_ledger_entry,
    make_input_df,
    collect_sorted_rows,
)


def make_transfer_entries(
    withdrawal_ids, deposit_ids, amount, day="2024-01-02", **overrides
):
    """Build withdrawals from account 10 and deposits of the same amount to account 11."""
    legs = [(withdrawal_ids, "withdraw", 10), (deposit_ids, "deposits", 11)]
    return [
        make_ledger_entry(
            day,
            amount,
            txn_type,
            entry_id=entry_id,
            account_id=account_id,
            category=f"c{entry_id}",
        )
        | overrides
        for entry_ids, txn_type, account_id in legs
        for entry_id in entry_ids
    ]


def test_group_with_multiple_pairs_is_scanned_once(spark):
    rows = [
        *make_transfer_entries([1, 2], [3, 4], 5),
        *make_transfer_entries([5], [], 6),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    ledger_df = make_input_df(spark, "ledger_history", rows).filter(
        count_row.asNondeterministic()()
    )
    result = transfers.own_transfers(ledger_df)
    assert collect_sorted_rows(result.select("withdraw_id", "deposit_id")) == [
        (1, 3),
        (2, 4),
    ]
    assert rows_read.value == len(rows)


@pytest.mark.parametrize("large_group", [2, 3])
def test_large_group_transfers_match_sql(
    spark, medium_tables, monkeypatch, large_group
):
    monkeypatch.setattr(transfers, "LARGE_GROUP_ROWS", large_group)
    result = transfers.own_transfers(read_ledger(spark, medium_tables))
    assert_matches_sql(result, medium_tables, "own_transfers")


@pytest.mark.parametrize("large_group", [2, 4, 100])
def test_transfers_handle_nulls_and_duplicates(spark, monkeypatch, large_group):
    monkeypatch.setattr(transfers, "LARGE_GROUP_ROWS", large_group)
    # These rows and their missing values are synthetic.
    rows = [
        *make_transfer_entries([1, 1], [2, 2], 1),
        *make_transfer_entries([None, 3], [4, 5], 2),
        *make_transfer_entries([6, 7], [8, 9], 3, holder_id=None),
        *make_transfer_entries([10], [11], 4, day=None),
        *make_transfer_entries([12], [13], 5, account_id=None),
        *make_transfer_entries([14], [15], 6, account_id=10),
        *make_transfer_entries([16], [17], 0),
        *make_transfer_entries([18, 19, 20, 21], [], 7),
        *make_transfer_entries([22], [], -8, category=None),
        *make_transfer_entries([], [23], 8),
        *[row | {"amount": None} for row in make_transfer_entries([24], [25], 9)],
    ]
    result = transfers.own_transfers(
        make_input_df(spark, "ledger_history", rows), ["category"]
    )
    assert_same_rows(
        collect_sorted_rows(result.select("withdraw_id", "deposit_id", "category")),
        [
            *[(1, 2, "c1"), (1, 2, "c1"), (3, 4, "c3"), (3, 5, "c3")],
            *[(6, 8, "c6"), (10, 11, "c10"), (22, 23, None)],
        ],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [make_ledger_entry("2024-01-02", 5, "credit")],
        make_transfer_entries([1], [], 5),
    ],
)
def test_ledger_without_deposits_has_no_transfers(spark, rows):
    assert transfers.own_transfers(
        make_input_df(spark, "ledger_history", rows)
    ).isEmpty()


def test_large_group_returns_all_pairs(spark):
    num_pairs = transfers.LARGE_GROUP_ROWS + 5
    rows = make_transfer_entries(
        range(num_pairs), range(num_pairs, 2 * num_pairs + 3), 5
    )
    result = transfers.own_transfers(make_input_df(spark, "ledger_history", rows))
    expected = [(i, num_pairs + i) for i in range(num_pairs)]
    assert collect_sorted_rows(result.select("withdraw_id", "deposit_id")) == expected
