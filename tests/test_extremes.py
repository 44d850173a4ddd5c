"""Tests for amounts and IDs at the limits of their column types, and for a mistyped year."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from ledgerloom.catalog import JOBS, QUERIES
from tests.support import (
    assert_matches_sql,
    make_ledger_entry,
    collect_sorted_rows,
    run_queries_concurrently,
    write_tables,
)

MAX_AMOUNT = Decimal("9999999999999999.99")
BOUNDARY_IDS = [-(2**63), 2**63 - 1]


@pytest.fixture(scope="module")
def extreme_tables(spark, tmp_path_factory):
    accounts = [
        {"holder_id": boundary_id, "account_id": boundary_id}
        for boundary_id in BOUNDARY_IDS
    ]
    transactions = [
        ("withdraw", MAX_AMOUNT),
        ("deposits", -MAX_AMOUNT),
        ("credit", MAX_AMOUNT),
        ("credit", -MAX_AMOUNT),
    ]
    ledger_rows = [
        make_ledger_entry(
            date(2023, month, 1),
            amount,
            txn_type,
            description="Shop",
            category="Pets",
            **account,
        )
        for account in accounts
        for month in range(1, 7)
        for txn_type, amount in transactions * 12
    ]
    ledger_rows[0]["entry_id"], ledger_rows[-1]["entry_id"] = BOUNDARY_IDS
    money_fields = dict.fromkeys(
        ["withdrawals", "deposits", "balance", "amount"], f"-${MAX_AMOUNT}"
    )
    raw_fields = {"date_text": "Jun 1, 2023", **money_fields}
    statement_rows = [
        {"pull_id": account["holder_id"], "row_no": row_no} | account | raw_fields
        for account in accounts
        for row_no in [*BOUNDARY_IDS, 0, 1]
    ]
    budget = {
        "category": "Pets",
        "budget_month": date(2023, 1, 1),
        "amount": MAX_AMOUNT,
    }
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        accounts=accounts,
        ledger_history=ledger_rows,
        bank_rows=statement_rows,
        card_rows=statement_rows,
        budgets=[budget | account for account in accounts],
    )


@pytest.fixture(scope="module")
def results(spark, extreme_tables):
    return run_queries_concurrently(spark, QUERIES | JOBS, extreme_tables)


@pytest.mark.parametrize("name", QUERIES | JOBS)
def test_boundary_values_do_not_overflow(results, name):
    rows = collect_sorted_rows(results[name].result())
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()


def test_sums_preserve_decimal_precision(spark, extreme_tables):
    cash_flow = QUERIES["monthly_cash_flow"](spark, extreme_tables).first()
    assert (cash_flow.total_income, cash_flow.total_spending) == (
        12 * MAX_AMOUNT,
        -24 * MAX_AMOUNT,
    )
    differences_df = QUERIES["balance_reconciliation"](spark, extreme_tables).select(
        "difference"
    )
    assert collect_sorted_rows(differences_df) == [(2 * MAX_AMOUNT,)] * 6


def test_mistyped_year_is_gap_filled_without_extra_partitions(spark, tmp_path):
    rows = [
        {"date_text": text, "amount": "1"} for text in ("Jan 2, 1500", "Jan 2, 2000")
    ]
    data_dir = write_tables(tmp_path / "tables", card_rows=rows)
    result_df = JOBS["monthly_ledger_refresh"](spark, data_dir, tmp_path / "out")
    assert_matches_sql(result_df, data_dir, "monthly_ledger_refresh")
    assert len(list(tmp_path.glob("out/ledger_table/*/part=*"))) == 2
