"""Queries that flatten, validate and profile incoming data."""
