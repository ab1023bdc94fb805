"""Queries that build, route, render and backfill alarm tables."""
