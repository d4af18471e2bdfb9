"""Readers for raw exports and storage for tables and results."""
