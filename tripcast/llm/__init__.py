"""Operators for preparing large text corpora for language-model training.

Each operator takes and returns DataFrames; :mod:`tripcast.llm.queries` applies
them to the stored tables.  Nothing else in the library imports this package.
"""
