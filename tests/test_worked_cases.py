"""Test queries against hand-calculated results and check invariants on edge-case tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import JOBS, QUERIES
from ledgerloom.ledger.stored import read_ledger
from tests.awkward_tables import write_edge_case_tables
from tests.support import collect_sorted_rows, write_tables
from tests.worked_cases import BANK_PULL_ROWS


def format_value(value):
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, float):
        return f"{value:.4g}"
    if isinstance(value, date):
        return str(value).removeprefix("2024-")
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def test_pull_lookback_is_configurable(spark, tmp_path):
    tables = write_tables(tmp_path, **BANK_PULL_ROWS)
    due_df = QUERIES["accounts_due_for_pull"](spark, tables, reach_days={"bank_a": 120})
    assert collect_sorted_rows(due_df.select("account_id", "days_left")) == [
        (10, 120),
        (12, None),
    ]
    plan_df = QUERIES["backfill_plan"](
        spark, tables, windows={"bank_a": ["1 day", "6 months"]}
    )
    assert collect_sorted_rows(plan_df.select("pull_window", "lost_days")) == [
        (None, 119),
        *[("6 months", 0)] * 2,
    ]


@pytest.mark.parametrize(
    ("name", "sides"),
    [
        ("own_transfers", ["withdraw_id", "deposit_id"]),
        ("card_payment_matches", ["payment_id", "withdraw_id"]),
        ("refund_matches", ["refund_id", "charge_id"]),
    ],
)
def test_no_entry_is_matched_twice(spark, awkward, name, sides):
    pairs = collect_sorted_rows(QUERIES[name](spark, awkward).select(sides).dropna())
    ids = [entry_id for pair in pairs for entry_id in pair]
    assert ids and len(ids) == len(set(ids))


def test_unpaid_amounts_sum_to_outstanding_card_balance(spark, awkward):
    unpaid_df = (
        QUERIES["card_debt_aging"](spark, awkward)
        .groupBy("account_id")
        .agg(F.sum("unpaid"))
    )
    entries_by_card = (
        read_ledger(spark, awkward).where("txn_type = 'credit'").groupBy("account_id")
    )
    balances = dict(collect_sorted_rows(entries_by_card.agg(F.sum("amount"))))
    assert all(
        amount == max(balances[account_id], 0)
        for account_id, amount in collect_sorted_rows(unpaid_df)
    )


@pytest.mark.parametrize(
    "name", ["build_daily_ledger", "build_signed_ledger", "monthly_ledger_refresh"]
)
def test_each_holder_has_contiguous_dates_and_one_origin_per_day(spark, awkward, name):
    ledger_pdf = JOBS[name](spark, awkward).toPandas()
    for _, dates in ledger_pdf.groupby("holder_id").txn_date:
        assert dates.nunique() == (dates.max() - dates.min()).days + 1
    if "origin" in ledger_pdf:
        assert ledger_pdf.groupby(["holder_id", "txn_date"]).origin.nunique().max() == 1
