"""Operators that prepare web text, pages, chats and embeddings for language-model training."""
