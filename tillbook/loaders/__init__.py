"""Batch jobs that validate feeds and uploaded files and merge them into the books."""
