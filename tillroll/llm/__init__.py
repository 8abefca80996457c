"""Operators that turn a web corpus into training data for a language model.

Each operator lives in its own module and works on DataFrames. ``queries`` applies them to a folder
of tables. Nothing else in the library depends on this package.
"""
