"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and reads only the columns it needs, so extra columns have no
effect. Null text is treated as an empty string, and duplicate rows count as separate documents.
"""
