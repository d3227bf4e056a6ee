"""Preparing text for language-model training: scans, deduplication, mixing and packing."""
