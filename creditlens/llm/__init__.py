"""Operators for preparing language-model training data, each a Spark job over a table.

Nothing else in the library imports this subpackage.
"""
