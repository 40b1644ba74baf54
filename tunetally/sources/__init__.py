"""Readers and writers for input tables, topics, the share table, published outputs and working directories."""
