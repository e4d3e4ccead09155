"""Operators for preparing language-model training data: filtering, deduplication, tokenising and packing.

Every operator is a function from DataFrames to a DataFrame. Text is handled in Arrow batches inside tasks;
Spark partitions, shuffles and joins. ``jobs`` holds the ready-made runs over the tables of a data folder.
"""
