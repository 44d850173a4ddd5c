"""Ledger models: categorization, forecasting, segmentation, spending habits and seasonality."""
