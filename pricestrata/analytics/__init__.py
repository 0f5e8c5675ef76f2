"""Price analytics.

Each analysis is a DataFrame transformation paired with a job that runs it on a data directory. The transformations
expect curated rows, so they work on both lake snapshots and raw tables curated on read.
"""
