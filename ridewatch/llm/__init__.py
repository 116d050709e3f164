"""Operators for preparing language-model training data with Spark.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``queries`` applies them to the tables of a data folder.
"""
