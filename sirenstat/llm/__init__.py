"""Operators for preparing training text: cleaning, deduplication,
decontamination, tokenising, packing, scoring and vector search."""
