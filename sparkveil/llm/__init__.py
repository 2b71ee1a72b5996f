"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function, and ``jobs`` holds the
jobs that apply them to stored tables.  Nothing else in the library imports this package.
"""
