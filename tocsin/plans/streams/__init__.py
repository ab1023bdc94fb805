"""Single-purpose streaming jobs, run over stored tables."""
