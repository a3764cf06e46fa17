"""Warehouse tables, defined as DataFrames over the raw tables and the store's business rules."""
