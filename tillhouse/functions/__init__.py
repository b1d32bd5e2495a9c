"""Column expressions: small, native and free of any knowledge about tables."""
