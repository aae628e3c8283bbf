"""Column-level building blocks: tokenizers, hashes, vector entries, message JSON."""
