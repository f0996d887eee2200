"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents, pages,
conversations or vectors; ``queries`` applies them to a folder of tables.
"""
