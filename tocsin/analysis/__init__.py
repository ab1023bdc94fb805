"""Reports, sketches and models that help operators tune rules and escalation settings."""
