"""Batch entry points. Each takes a session and locations, and is safe to run again."""
