"""Preparation of text, vectors, pages and conversations for language-model training."""
