"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own options, and a ``*_job(spark, folder)`` form that reads the tables
``documents``, ``labels`` or ``benchmark`` from a folder.
"""
