"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``source``, ...) or of embeddings; :mod:`defectscope.llm.queries` applies them
to whole tables.
"""
