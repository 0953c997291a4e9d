"""Operators that prepare web-scale text for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
stated, ``lang`` and ``source``) and returns one, so they compose with any
source.  ``cellscope.llm.queries`` runs each over a folder of Parquet tables.
"""
