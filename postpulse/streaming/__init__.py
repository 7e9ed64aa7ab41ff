"""Structured Streaming jobs.

Each `start_*` function returns the running query. Its `trigger` is None for back-to-back
micro-batches, an interval such as "30 seconds", or `sinks.AVAILABLE_NOW` to stop at the end of
the log. Restarting a job on the same table resumes it with exactly-once semantics.
"""
