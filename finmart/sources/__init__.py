"""Declared schemas of the extracts, readers and layered table storage."""
