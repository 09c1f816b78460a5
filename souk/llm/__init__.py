"""Operators that prepare documents, pages and conversations as language-model training data."""
