"""Sinks that are safe to rerun: date-partitioned tables, keyed stores, published files and reports."""
