"""The jobs that keep a lake in order: storing, validating, compacting, refreshing, publishing and reading.

Each module has the job itself, which takes a :class:`~pricestrata.store.lake.Lake`, and ready-made runs of it
that take a session and a data folder.
"""
