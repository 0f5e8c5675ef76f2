"""Streaming jobs that update tables as raw files arrive.

Sources restate prices years later, so these streams use no watermarks and never drop late rows. Every table update
is idempotent, which together with Spark's checkpointing gives exactly-once semantics.
"""
