"""Operators that prepare text, pages, embeddings and conversations for model training."""
