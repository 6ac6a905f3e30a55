"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a source folder. Nothing else in the package imports this one.
"""
