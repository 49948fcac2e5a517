"""Preparing text for language-model training: deduplication, filtering, masking, packing.

Each module holds one operator that takes and returns DataFrames, and a function of
``(spark, folder)`` that applies it to the whole ``documents`` table of a folder.
"""
