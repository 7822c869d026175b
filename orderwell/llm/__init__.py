"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its
parameters, its handling of odd input and its cost stated in the docstring. ``queries``
applies them to the tables of a data folder and returns compact results.
"""
