"""Text operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames; :mod:`.queries` applies
them to the tables of a data folder. Nothing else in the library depends on this package.
"""
