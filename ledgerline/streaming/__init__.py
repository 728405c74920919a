"""Structured Streaming versions of the audit's continuous steps."""
