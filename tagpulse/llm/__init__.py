"""Operators that prepare text collections for training language models.

Each module holds one operator as a function of DataFrames, and the job that applies it to the
tables of a data folder. Nothing outside this package imports it.
"""
