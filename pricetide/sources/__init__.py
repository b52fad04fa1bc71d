"""Readers and writers of the card tables."""
