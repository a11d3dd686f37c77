"""LLM training corpus preparation: language identification, deduplication, cleaning and packing."""
