"""Preparation of text corpora: filters, extraction, de-duplication, mixing, search and tokens."""
