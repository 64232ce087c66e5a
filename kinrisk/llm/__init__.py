"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame and returns it with result columns added. Result columns overwrite
input columns of the same name; all other columns pass through unchanged. ``queries`` applies each
operator to its full input table. The rest of the library does not import this package.
"""
