"""Build the daily ledger from statement rows, validate it and match its entries.

The ledger combines a holder's bank and card transactions. Each day without transactions gets one
*filler* row, so there are no gaps between the holder's first and last dates.
"""
