"""Operators that turn raw documents, web pages and chats into training data.

Every operator is a function from DataFrames to a DataFrame; the work is
partitioned and shuffled by Spark, and Python runs only on Arrow batches.
Nothing outside this subpackage imports it.
"""
