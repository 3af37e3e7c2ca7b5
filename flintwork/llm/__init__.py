"""Text corpus preprocessing for language model training.

Operators take DataFrames and return one row per input row, preserving duplicate rows and null ids. They read only
their documented columns and treat null text as empty. Functions that filter or rewrite a corpus return all input
columns, regardless of their names. ``jobs`` applies each operator to stored tables. Nothing else in the library
depends on this package.
"""
