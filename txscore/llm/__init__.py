"""Preparing text corpora for training language models.

Every module holds one operator on DataFrames; ``jobs`` applies them to the
Parquet tables of a data folder.
"""
