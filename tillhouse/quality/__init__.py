"""Audits that report data quality issues and how cleaning handles them."""
