"""Operators that prepare web text, embeddings and pages for language-model training."""
