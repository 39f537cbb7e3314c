"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and a thin query that applies it to a folder of source
tables (``documents``, ``pages``, ``conversations``, ``labels``,
``benchmark``).  Operators read whole texts, keep every row they are not asked
to remove, and need no more memory per task than its own rows take.
"""
