"""Readers that parse tables, polled feeds and uploaded files into typed rows."""
