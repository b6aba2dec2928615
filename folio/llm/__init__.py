"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its rules for
odd input in the docstring. `jobs` applies them to the tables of a corpus folder.
"""
