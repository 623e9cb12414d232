"""Readers for the inputs of the recommender and its ingest chain."""
