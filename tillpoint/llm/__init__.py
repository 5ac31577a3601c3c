"""Text-corpus preparation: deduplication, filtering, mixing, sharding, search and tokenizing."""
