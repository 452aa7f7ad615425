"""Operators for preparing large text corpora: filters, near-duplicates, encodings, archives."""
