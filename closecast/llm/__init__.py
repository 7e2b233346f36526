"""Operators that prepare a text corpus for training language models. Nothing else in Closecast depends on them.

Unless documented otherwise, they read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name.
"""
