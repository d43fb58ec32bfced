"""Operators that prepare text corpora for training language models.

Each operator is a function of DataFrames; :mod:`innkeep.llm.jobs` binds them
to the tables of a folder.
"""
