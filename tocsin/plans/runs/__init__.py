"""Queries over runs of consecutive alarms and timer episodes."""
