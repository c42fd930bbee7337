"""Operators that prepare text for training language models.

Each module holds one operator with a general interface: it takes a DataFrame with the columns it names, ignores any
other columns, and returns a new DataFrame. :mod:`cadence.llm.queries` applies them to the tables of an input folder.
"""
