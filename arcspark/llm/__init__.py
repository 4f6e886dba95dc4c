"""Preparation of language-model training data: cleaning, deduplication, tokenisation, formats."""
