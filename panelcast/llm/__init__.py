"""Preparing text and web pages as training data for language models, as Spark jobs.

Every operator takes DataFrames and column names and returns a DataFrame with
the row's id and the operator's own columns, so extra input columns, whatever
their names, never clash with the result.
"""
