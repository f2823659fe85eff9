"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns) and the ready-made report that runs it over
a folder of stored tables.
"""
