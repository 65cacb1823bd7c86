"""Corpus preprocessing for language model training: filtering, deduplication, redaction, scoring and tokenization.

Operators read documents from the ``doc_id`` (integer) and ``text`` columns. All other columns are ignored, so their
names never collide with the operators' own. Null text is treated as an empty string.
"""
