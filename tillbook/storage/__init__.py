"""Shared file system utilities for small control files and intermediate tables."""
