"""Readers for point-of-sale (POS) tables and exports, and storage for results."""
