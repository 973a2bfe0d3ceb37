"""Structured Streaming versions of the incremental jobs.

Inputs are folders (or globs) of files that land over time; progress and operator
state live in the query's checkpoint folder, so a restarted query neither skips nor
repeats a file.
"""
