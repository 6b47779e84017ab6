"""Preparing text, pages and vectors for language-model training.

Each module holds one operator with a general interface (DataFrames in and out) and the thin
``run_*`` query that applies it to the Parquet tables of a folder.
"""
