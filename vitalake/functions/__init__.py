"""Column expressions: parsers for exported text, JSON readers and similarity kernels."""
