"""Readers for tables, streams, databases and rule folders, each with a declared schema."""
