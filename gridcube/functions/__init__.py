"""Column expressions: tile grid, longitude convention, day windows, keys."""
