"""Queries for statistical estimation and machine learning."""
