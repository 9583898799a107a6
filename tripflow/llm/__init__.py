"""Operators for preparing text corpora: extraction, scanning, deduplication, tokenizing and scoring."""
