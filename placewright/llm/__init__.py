"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. They preserve all input
rows and columns and add their output columns, overwriting any existing columns with the same names.
"""
