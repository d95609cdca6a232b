"""Column-level functions: JSON codec, text decoding, geometry, times and coercions."""
