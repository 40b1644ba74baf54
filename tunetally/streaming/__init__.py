"""Long-running Structured Streaming jobs.

Each ``start_*`` function returns a running query. When restarted with the same checkpoint, the query
resumes where it stopped, without losing or duplicating rows.
"""
