"""Build and analyze a daily ledger from bank and card statements with Spark."""

__version__ = "0.1.0"
