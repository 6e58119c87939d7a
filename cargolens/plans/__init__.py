"""Batch jobs that combine operators and publish their results in a workspace."""
