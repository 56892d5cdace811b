"""Preparation of text corpora for language models: cleaning, deduplication, tokens and scores."""
