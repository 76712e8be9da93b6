"""Preparing text for language models: filters, near-duplicates, decontamination, tokens."""
