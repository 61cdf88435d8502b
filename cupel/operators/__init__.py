"""Reusable DataFrame transformations, independent of specific table and column names."""
