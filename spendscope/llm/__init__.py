"""Operators that prepare documents, pages, conversations and vectors for model training.

Each module holds one operator with its own general interface; ``jobs``
applies them to whole tables.
"""
