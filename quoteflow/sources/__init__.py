"""Readers and writers: input tables, feeds, warehouse, files and serving tables."""
