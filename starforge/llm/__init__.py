"""Operators for preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the stored tables. Nothing else in the library
imports this subpackage.
"""
