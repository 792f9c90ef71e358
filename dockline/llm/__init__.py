"""Operators that prepare text corpora for model training.

Each operator takes and returns DataFrames; :mod:`dockline.llm.jobs` applies
them to the tables of a data folder.
"""
