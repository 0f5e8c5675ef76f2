"""Storage layer for the lake: append-only raw batches, curated snapshots, and views over both."""
