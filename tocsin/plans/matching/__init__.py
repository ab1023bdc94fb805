"""Queries that match stored messages against rules."""
