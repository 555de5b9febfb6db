"""Readers for the source extracts, the change feeds and SQL dumps."""
