"""Batch jobs. Each takes a session and paths, can be run again safely, and returns a report."""
