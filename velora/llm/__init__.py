"""Operators that prepare text for training language models, as Spark jobs.

Each module holds one operator on DataFrames and, below it, the job that
applies it to the ``documents`` (or ``conversations``) table of a data folder.
"""
