"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns replace
input columns of the same name and pass all others through. Nothing else in the library depends on
this subpackage.
"""
