"""Supported institutions and their statement columns."""

BANK_A = "bank_a"
BANK_B = "bank_b"
CARD = "card"

# Lookback of a regular pull, in days.
REACH_DAYS = {BANK_A: 30, BANK_B: 30, CARD: 90}
# Lookback windows that can be requested for a pull.
PULL_WINDOWS = {
    BANK_A: ("30 days", "120 days"),
    BANK_B: ("30 days",),
    CARD: ("14 days", "3 months", "6 months", "14 months"),
}

BANKING_FOLDER = "banking"
CREDIT_FOLDER = "credit"

# Table column names mapped to CSV header names, in file order.
BANK_COLUMNS = {
    "date_text": "Date",
    "description": "Description",
    "withdrawals": "Withdrawals",
    "deposits": "Deposits",
    "balance": "Balance",
}
CARD_COLUMNS = {
    "date_text": "Date",
    "category": "Category",
    "merchant": "Merchant",
    "amount": "Amount",
}

BANK_MONEY = ("withdrawals", "deposits", "balance")
CARD_MONEY = ("amount",)
