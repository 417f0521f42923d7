"""Column builders used by the jobs."""
