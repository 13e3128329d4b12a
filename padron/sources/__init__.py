"""Readers and writers of the raw inputs and curated tables."""
