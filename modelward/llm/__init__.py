"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``modelward.llm.jobs`` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""
