"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing outside this subpackage imports it.
"""
