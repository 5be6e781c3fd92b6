"""Composite jobs: feature sets, validation, workflows and query jobs."""
