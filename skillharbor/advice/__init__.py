"""Batch advice for candidates: market reach and skill recommendations."""
