"""Operators that prepare large text collections for language-model training.

Every operator takes DataFrames and returns one. The functions named after a job take
``(spark, source)`` and run it over the tables stored below ``source``.
"""
