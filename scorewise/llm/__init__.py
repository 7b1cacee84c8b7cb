"""Operators for preparing language-model training text with Spark.

Each module holds one operator on DataFrames of documents (or web pages) and
the function that applies it to a folder of tables.
"""
