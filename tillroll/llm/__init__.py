"""Preparing text, pages, vectors and dialogues as language-model training data."""
