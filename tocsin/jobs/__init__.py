"""End-to-end jobs, from source to sink.

Each streaming job adds its stages to a ``StreamJob`` and returns its main output. It reloads its rules or templates
for every micro-batch, and resumes after a stop or crash without losing or duplicating rows in its tables.
"""
