"""Structured Streaming building blocks: the job runner and stateful operators."""
