"""Queries over event-time windows."""
