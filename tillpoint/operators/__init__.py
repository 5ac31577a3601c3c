"""DataFrame -> DataFrame transformations in the canonical schema."""
