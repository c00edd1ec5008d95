"""Domain-independent `DataFrame -> DataFrame` transformations."""
