"""Predefined queries over a directory of the standard tables, each a function of ``(spark, tables)``.

Plans never modify their input. A plan that runs a job gives it a new workspace in the shared directory, with a
copy of any store that the job updates. Plans that can be expressed in plain SQL have an equivalent DuckDB query
named ``<NAME>_SQL``, which the tests use to verify the plan's output.
"""
