"""Column expressions: dates, durations, CSV fields, JSON and text."""
