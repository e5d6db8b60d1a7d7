"""Readers for topic captures, producer input and stored tables."""
