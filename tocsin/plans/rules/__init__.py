"""Queries that import, derive and audit rules."""
