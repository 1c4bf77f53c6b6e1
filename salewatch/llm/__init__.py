"""Operators that prepare large text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the ``documents``, ``pages`` and ``benchmark``
tables of a folder.
"""
