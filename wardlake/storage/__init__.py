"""Storage layer: data lake zones, their tables, and shared scratch space."""
