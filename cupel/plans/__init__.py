"""Data model and jobs for the card payment warehouse.

Every job takes a SparkSession and an input data directory, and returns a DataFrame. Jobs that
write tables also take ``out_dir``; see :class:`cupel.plans.workspace.Workspace`. Each job module
has a matching ``_sql`` module with the DuckDB reference queries that the tests compare against.
"""
