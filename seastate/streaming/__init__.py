"""Structured Streaming versions of the jobs: incremental, restartable, exact at the end."""
