"""Embedding and chat inference on tables, with batching, rate limiting and failure isolation."""
