"""Analyses of the stored ledger: cash flow, trends, categories, payees, sizes, credit, budgets.

The analyses follow a common pattern: aggregate the ledger by holder and period, which lets Spark
partially aggregate before the shuffle, then apply window functions only to the aggregates. This
avoids data skew even when a single holder accounts for a third of all rows.
"""
