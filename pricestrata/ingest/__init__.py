"""Ingest landed feeds into raw batches.

Each feed has three components: a ``normalise_*`` function that converts landed DataFrames to typed rows, a ``Feed``
that declares its input tables and output datasets, and an ``ingest_*`` job that runs it on a data directory.
"""
