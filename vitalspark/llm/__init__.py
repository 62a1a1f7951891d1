"""Operators for preparing language-model training data: scoring, filtering, deduplication, tokenization, sharding.

Each module holds one operator that works on any table with the named columns;
``queries`` applies them to the ``documents``, ``embeddings`` and
``benchmark`` tables of a folder.
"""
