"""Operators for preparing language-model training text, one module per method.

Each module has a general function over any DataFrame of documents or
pages and a ``*_query(spark, data_dir)`` that applies it to a stored table.
"""
