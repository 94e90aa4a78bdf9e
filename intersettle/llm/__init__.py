"""Preparation of training text: extraction, deduplication, filtering, scoring,
tokenization, packing and vector search, each as a Spark operator."""
