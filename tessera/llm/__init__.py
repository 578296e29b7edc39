"""Preparation of text corpora: cleaning, deduplication, scanning and mixing of documents."""
