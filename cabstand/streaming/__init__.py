"""Structured Streaming entry points that incrementally update stored results as data arrives."""
