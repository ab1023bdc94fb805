"""Queries that help tune rules and escalation settings."""
