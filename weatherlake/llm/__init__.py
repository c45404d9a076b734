"""Operators that prepare text for language-model training: filtering, de-duplication, scanning and tokenizing.

Each operator takes and returns DataFrames; beside it stands a function of
``(spark, folder)`` that applies it to a whole stored table.  Nothing else in
the library imports this package.
"""
