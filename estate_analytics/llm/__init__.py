"""Operators that prepare text for language-model training.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the delivered ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` tables.
"""
