"""Runnable jobs: each takes a session and the folder holding the feed tables.

A job reads the tables it needs, applies the operators with their default
parameters and returns a DataFrame (jobs that write also read their result
back). Parameters without a fixed default are derived from the data, for
example the latest feed day, so every job scales with its input.
"""
