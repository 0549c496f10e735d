"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage.  Documents are tables
with at least ``doc_id`` and ``text``; every operator states in its docstring
what it returns for null and empty texts and for repeated rows.
"""
