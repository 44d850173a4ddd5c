"""Small synthetic test tables with frequent ties, nulls and duplicates.

Values are sampled from small sets to force collisions. The tables satisfy only the invariants that
the library relies on: a single pull can mix holders, accounts and timestamps.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support import make_ledger_entry, write_tables

BAD_DATES = [
    None,
    "",
    "Pending",
    "Feb 30, 2024",
    " Jan 2, 2024",
    "2024-01-03",
    "January 4, 2024",
]
BAD_DATES += [
    "5 Jan 2024",
    "1/6/2024",
    "Jan 7",
    "Jan 8, 2024\n",
    "13/1/2024",
    "Jan 9, 0000",
]
AMOUNT_STRINGS = [
    "$5.00",
    "5",
    "-$5.00",
    "−5.00",
    "$1,234.50",
    "0.00",
    "710e-2",
    "$1.005",
]
AMOUNT_STRINGS += ["+$3.00", " 7.1 "]
BAD_AMOUNT_STRINGS = [None, "", "nan", "(5.00)", "−", " ", "1_000"]
TEXTS = [None, "", " ", "#1", " # 2", "Corner Shop", "corner shop #7", "Corner  Shop"]
TEXTS += ["Corner Shoq", "Corner Sho", " CAFÉ ÉLAN #3"]
TEXTS += ["café élan", 'a,"b"\\\nc', "None", "商店 🎁 market", "Rent"]
CATEGORIES = [
    None,
    "",
    "None",
    "Debit_Card",
    "Dining",
    "DINING",
    "Books, Music",
    "Éclairs",
    "Pets",
]
TXN_TYPES = ["withdraw", "deposits", "credit"] * 5 + [None, "None", "deposit", "Credit"]
AMOUNTS = [
    "0",
    "0",
    "5",
    "5",
    "5",
    "-5",
    "-5",
    "7.25",
    "-7.25",
    "0.01",
    "120",
    "640.10",
]
TIMESTAMPS = [
    datetime(2024, month, day, hour, 30, tzinfo=UTC)
    for month, day in [(1, 5), (1, 20), (3, 1)]
    for hour in (0, 23)
]


def write_edge_case_tables(folder, seed=0):
    draw = random.Random(seed)
    return write_tables(
        folder,
        accounts=_random_accounts(draw),
        bank_rows=_random_statement_rows(draw, _random_bank_values),
        card_rows=_random_statement_rows(draw, _random_card_values),
        statement_files=_with_duplicates(
            draw, [_file(draw, pull_id) for pull_id in range(60)]
        ),
        ledger_history=_random_ledger(draw),
        budgets=_random_budgets(draw),
    )


def _with_duplicates(draw, rows):
    rows = rows + draw.choices(rows, k=len(rows) // 5)
    return draw.sample(rows, len(rows))


def _random_pull_metadata(draw):
    return {
        "holder_id": draw.randint(1, 3),
        "account_id": draw.randint(10, 16),
        "institution": draw.choice(["bank_a", "bank_b", "card", "other"]),
        "pulled_at": draw.choice(TIMESTAMPS),
    }


def _random_accounts(draw):
    return [
        {
            "account_id": account_id,
            "holder_id": draw.randint(1, 2),
            "account_name": draw.choice(
                [None, "", "My Card", "My/Card", "Épargne 🥚", "x" * 300]
            ),
            "account_type": draw.choice([None, "credit", "Credit", "banking"]),
            "credit_limit": draw.choice(
                [None, Decimal(0), Decimal(-1), Decimal(500), Decimal(3)]
            ),
        }
        for account_id in range(11, 30)
    ]


def _random_date_string(draw, start):
    day = start + timedelta(days=draw.choice([0, 0, 1, 2, 5, 9]))
    valid_dates = [f"{day:%b} {day.day}, {day:%Y}", f"{day:%b %d, %Y}".upper()]
    return draw.choice(BAD_DATES if draw.random() < 0.15 else valid_dates)


def _random_amount_string(draw):
    return draw.choice(BAD_AMOUNT_STRINGS if draw.random() < 0.3 else AMOUNT_STRINGS)


def _random_bank_values(draw):
    amounts = {
        name: _random_amount_string(draw)
        for name in ("withdrawals", "deposits", "balance")
    }
    return {"description": draw.choice(TEXTS[:2] + TEXTS[-5:]), **amounts}


def _random_card_values(draw):
    merchant = draw.choice(TEXTS[:2] + TEXTS[-4:])
    category = draw.choice(CATEGORIES)
    return {
        "merchant": merchant,
        "category": category,
        "amount": _random_amount_string(draw),
    }


def _random_statement_rows(draw, make_values):
    rows = []
    for pull_id in range(40):
        pull_metadata = _random_pull_metadata(draw)
        start = date(2023, 12, 28) + timedelta(draw.choice([0, 2, 70, 80, 150]))
        for row_no in draw.sample(
            [*range(-2, 25), 65_535, 65_536, 10**12], draw.randint(1, 25)
        ):
            row_key = {"pull_id": pull_id, "row_no": row_no}
            row_metadata = (
                _random_pull_metadata(draw) if draw.random() < 0.1 else pull_metadata
            )
            rows.append(
                {
                    **row_key,
                    **row_metadata,
                    "date_text": _random_date_string(draw, start),
                    **make_values(draw),
                }
            )
    return _with_duplicates(draw, rows)


def _file(draw, pull_id):
    pull_metadata = _random_pull_metadata(draw)
    is_card = pull_metadata["institution"] == "card"
    header = ["Date", "Category", "Merchant", "Amount"]
    header = (
        header
        if is_card
        else ["Date", "Description", "Withdrawals", "Deposits", "Balance"]
    )
    if draw.random() < 0.5:
        header = draw.sample(
            header + draw.choice([[], ["Note", "a,b"]]), draw.randint(3, 4)
        )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=draw.choice(["\n", "\r\n", "\n\n"]))
    writer.writerow(header)
    for _ in range(draw.randint(0, 8)):
        values = {"date": _random_date_string(draw, date(2024, 1, 1))}
        values |= _random_bank_values(draw) | _random_card_values(draw)
        fields = [values.get(column.lower()) for column in header]
        writer.writerow(draw.choice([fields] * 6 + [fields[:-1], [*fields, ""]]))
    csv_text = buffer.getvalue()
    variants = [None, "", "\ufeff", "\ufeff" + csv_text, csv_text.rstrip("\r\n")]
    content = draw.choice([csv_text] * 6 + variants)
    return {"pull_id": pull_id, **pull_metadata, "csv_text": content}


def _random_ledger(draw):
    def make_row(holder_id, day, amount, txn_type, description):
        return make_ledger_entry(
            day,
            amount,
            txn_type,
            holder_id=holder_id,
            account_id=draw.choice([None, 10, 11, 12, 13, 14]),
            description=description,
            category=draw.choice(CATEGORIES),
        )

    offsets = [
        0,
        1,
        2,
        6,
        7,
        35,
        36,
        62,
        63,
        100,
        130,
        290,
        320,
        366,
        370,
        400,
        420,
        421,
    ]
    rows = [
        make_row(
            draw.choice([1, 1, 1, 1, 2, 2, 3, draw.randint(4, 30)]),
            date(2022, 12, 26) + timedelta(draw.choice(offsets)),
            draw.choice(AMOUNTS),
            draw.choice(TXN_TYPES),
            draw.choice(TEXTS),
        )
        for _ in range(1500)
    ]
    for holder_id in range(31, 45):
        day = date(2023, 1, 31)
        for _ in range(draw.randint(3, 12)):
            rows.append(
                make_row(
                    holder_id, day, draw.choice([700] * 4 + [720]), "withdraw", "Rent"
                )
            )
            day += timedelta(draw.choice([0, 25, 26, 30, 30, 31, 31, 35, 36]))
    skewed_amounts = [1] * 400 + [3**power for power in range(14)]
    rows += [
        make_row(45, date(2023, 5, 1), amount, "credit", "Corner Shop")
        for amount in skewed_amounts
    ]
    rows = _with_duplicates(draw, rows)
    return [{**row, "entry_id": index * 997} for index, row in enumerate(rows, -50)]


def _random_budgets(draw):
    day_offsets = [*range(220), *range(427, 456)]
    return [
        {
            "holder_id": draw.choice([1, 2, 3, 99]),
            "category": draw.choice(CATEGORIES),
            "budget_month": date(2022, 12, 1) + timedelta(draw.choice(day_offsets)),
            "amount": draw.choice([None, *map(Decimal, [0, 5, 10, 130, 700, 2000])]),
            "set_at": draw.choice(TIMESTAMPS[:2]),
        }
        for _ in range(700)
    ]
