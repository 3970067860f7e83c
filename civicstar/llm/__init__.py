"""Preparation of language-model training data: filtering, deduplication, scoring and output.

Every operator takes and returns DataFrames.  ``jobs`` holds the ready-made queries over a
folder of tables; nothing outside this package imports it.
"""
