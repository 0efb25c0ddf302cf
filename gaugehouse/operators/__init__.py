"""DataFrame transformations. They never modify a stored table."""
