"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`shoplytics.llm.queries` applies
them to a folder of corpus tables. Nothing else in the library imports this package.
"""
