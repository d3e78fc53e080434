"""Operators that prepare large text collections for training language models.

Each module holds one operator.  Operators take DataFrames and column names and
return DataFrames; the ``run_*`` functions apply them to the tables of a folder.
"""
