"""Structured Streaming versions of the staging, load and report jobs."""
