"""Retention, customer value, assortment and store traffic analyses on the data as imported."""
