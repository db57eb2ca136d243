"""DataFrame transformations. They do not publish output or depend on storage paths."""
