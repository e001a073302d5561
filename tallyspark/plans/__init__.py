"""Runnable jobs: each takes a session and the folder holding the input tables.

A job loads the tables it needs with their declared types, applies the
operators and returns the result DataFrame (lazily, unless the job's purpose
is to write output, in which case it writes and returns what it wrote).
"""
