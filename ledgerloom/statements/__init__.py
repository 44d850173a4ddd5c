"""Parse saved pages and CSV files into typed statement rows and run statement-level analyses.

A *pull* is one download of one account's recent transactions, newest first. Pulls can overlap,
arrive late or be delivered more than once.
"""
