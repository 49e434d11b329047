"""Storage layer: tables, data lake zones and shared scratch space."""
