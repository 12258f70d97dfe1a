"""Preparing text for training language models: deduplication, extraction, filtering, mixing and packing.

Every module holds one operator that takes and returns DataFrames. ``jobs`` applies them
to the tables of a data folder.
"""
