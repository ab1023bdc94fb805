"""End-to-end jobs, run over stored tables."""
