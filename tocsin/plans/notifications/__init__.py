"""Queries that generate, merge and throttle notifications."""
