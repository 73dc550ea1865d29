"""Column expressions (stateless; usable on batch and streaming frames)."""
