"""Prepare a text corpus for language-model training: extraction, filtering, deduplication, scoring and packing.

Operators take documents with `doc_id` and `text` columns. They read no other columns, so extra columns may have any
name, and filter operators pass them through unchanged.
"""
