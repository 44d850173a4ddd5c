"""Small synthetic inputs with hand-calculated results, covering ties, nulls and boundaries.

Fields are separated by whitespace and rows by ``;``, with ``-`` for null. Dates without a year
default to 2024, which began on a Monday. Entries and statement rows are numbered from 0 in order.
"""

from datetime import UTC, date, datetime
from decimal import Decimal
from typing import NamedTuple


class WorkedCase(NamedTuple):
    tables: dict
    columns: str
    expected: str
    where: str = "true"


def _parse_date(text):
    return date.fromisoformat(text if text.count("-") == 2 else f"2024-{text}")


def _parse_timestamp(text):
    return datetime.combine(_parse_date(text), datetime.min.time(), UTC)


def _format_statement_date(text):
    return (
        f"{_parse_date(text):%b %d, %Y}"
        if text[0].isdigit() and "/" not in text
        else text
    )


def _rows(text, **parsers):
    return [
        {
            name: None if token == "-" else parse(token)
            for (name, parse), token in zip(parsers.items(), row)
        }
        for row in map(str.split, text.split(";"))
    ]


def parse_ledger(text):
    """Parse ledger rows: date, type, amount, description, category, account ID and holder ID."""
    columns = dict(
        txn_date=_parse_date,
        txn_type=str,
        amount=Decimal,
        description=str,
        category=str,
    )
    return {"ledger_history": _rows(text, **columns, account_id=int, holder_id=int)}


def parse_budgets(text):
    """Parse budget rows: month, category, amount and the date the budget was set."""
    return {
        "budgets": _rows(
            text,
            budget_month=_parse_date,
            category=str,
            amount=Decimal,
            set_at=_parse_timestamp,
        )
    }


def parse_accounts(text):
    """Parse account rows: account ID, institution, name, type and credit limit."""
    columns = dict(account_id=int, institution=str, account_name=str, account_type=str)
    return {"accounts": _rows(text, **columns, credit_limit=Decimal)}


def parse_bank_rows(text):
    """Parse bank rows: date, withdrawals, deposits, balance, pull ID, pull date, account ID and institution."""
    statement_columns = dict(
        date_text=_format_statement_date, withdrawals=str, deposits=str, balance=str
    )
    pull_columns = dict(
        pull_id=int, pulled_at=_parse_timestamp, account_id=int, institution=str
    )
    return {"bank_rows": _rows(text, **statement_columns, **pull_columns)}


def parse_card_rows(text):
    """Parse card rows: date, merchant, amount, pull ID, pull date and account ID."""
    statement_columns = dict(date_text=_format_statement_date, merchant=str, amount=str)
    return {
        "card_rows": _rows(
            text,
            **statement_columns,
            pull_id=int,
            pulled_at=_parse_timestamp,
            account_id=int,
        )
    }


def make_monthly_withdrawals(payee, amounts, extra_fields=""):
    """Build ledger text with a withdrawal on the first of each month, starting in January."""
    rows = [
        f"{month:02}-01 withdraw {amount} {payee} {extra_fields}"
        for month, amount in enumerate(amounts, 1)
    ]
    return "; ".join(rows)


CASH_FLOW_LEDGER = parse_ledger(
    """01-01 deposits 1000 Pay; 01-07 withdraw -100 Shop; 01-08 credit 50 Cafe Dining;
    01-08 credit -30 Payment; 01-31 None 0; 01-31 deposit 7; 04-01 withdraw 200 Shop"""
)
TRANSFER_LEDGER = parse_ledger(
    """01-01 withdraw 50 Out - 10; 01-01 withdraw 50 Out - 10; 01-01 deposits 50 In - 10;
    01-01 deposits 50 In - 11; 01-02 withdraw 80 Bill; 01-07 credit -80 Thanks - 12;
    01-07 credit -80 Thanks - 12; 02-01 withdraw 9 Bill; 02-07 credit -9 Thanks - 12"""
)
REFUND_LEDGER = parse_ledger(
    """01-01 credit 50 Shop#1 Toys; 01-02 credit 50 shop#2 Toys; 01-05 credit -50 Shop;
    01-05 credit -50 Shop; 01-06 credit -50 Shop; 01-01 credit 7 Cafe Dining;
    03-31 credit -7 Cafe; 01-01 credit 8 Cafe Dining; 04-01 credit -8 Cafe;
    01-09 withdraw 20 Out Rent 10; 01-09 deposits 20 In - 11"""
)
BUDGET_LEDGER = (
    parse_ledger(
        """01-05 credit 70 Vet Pets; 02-05 credit 140 Vet Pets; 03-05 credit 101 Vet Pets;
    04-05 credit 100 Vet Pets; 04-06 credit 5 Cafe Dining; 05-05 credit 999 Vet Pets"""
    )
    | parse_budgets(
        """01-01 Pets 100; 02-17 Pets 100; 03-01 Pets 100 02-01; 03-01 Pets 500 01-01;
    04-01 Pets 1; 04-01 Pets 100; 05-01 Pets 100; 05-01 Pets -"""
    )
)
OUTLIER_LEDGER = parse_ledger(
    "; ".join(["01-01 credit 10"] * 20 + ["01-02 credit 100", "01-03 credit 9000"])
)
BANK_BALANCE_ROWS = parse_bank_rows(
    """01-30 - - 5 1 02-10; 01-30 - - 99 1 02-10; 01-31 - - 77 1 02-10; 01-31 - - -8 2 02-11;
    02-01 - - n/a 2 02-11; 02-02 - - 0 2 02-11; 01-15 - - 100 3 02-11 11"""
)
CARD_PULL_ROWS = parse_card_rows(
    """01-01 Cafe 4 1 01-03; 01-02 Hotel 100 1 01-03; 01-02 Hotel 120 2 01-09;
    01-03 Cafe 4 2 01-09; 01-03 Cafe 4 2 01-09"""
)
BANK_PULL_ROWS = (
    parse_bank_rows(
        """01-01 1 - - 1 01-10; 01-11 1 - - 2 01-20; 03-01 1 - - 3 05-20; Pending 1 - - 4 05-30;
    02-01 1 - - 5 02-01 11"""
    )
    | parse_accounts("10 bank_a Main banking; 12 card Gold credit; 13 card Loan other")
)
