"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns are
never read, so they may have any name; operators that return documents pass them through.
"""
