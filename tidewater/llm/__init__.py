"""Preparation of training text: deduplication, filtering, extraction, packing."""
