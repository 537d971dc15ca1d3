"""Preparation of training text: language identification, near-copy joins,
removal of repeated passages, source mixing, tokenising, language-model
scores, web archives, page text and vector search."""
