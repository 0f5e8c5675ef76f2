"""Load downloaded files into the landing tables that the ingest jobs read.

Landing is idempotent: reloading a file creates no duplicates. Input that cannot be loaded is skipped and recorded
as a notice.
"""
