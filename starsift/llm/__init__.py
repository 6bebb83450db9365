"""Training data preparation for language models: filtering, deduplication and tokenization."""
