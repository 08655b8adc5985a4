"""Operators for preparing training data: archives, chat text, deduplication, search, sharding,
packing, toxicity scoring and source mixing.

Each module is one operator that takes and returns DataFrames; `queries` applies
them to a folder of tables.  Nothing else in the library imports this package.
"""
