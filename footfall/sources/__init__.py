"""Readers and writers: input tables, CSV, the warehouse, databases and web services."""
