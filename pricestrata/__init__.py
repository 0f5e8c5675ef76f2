"""A Spark data lake for consumer prices: landed feeds, raw batches, curated snapshots and price analytics."""

from pricestrata.datasets import DATASETS
from pricestrata.errors import DatasetsFailed, UnknownDataset, UsageError
from pricestrata.registry import DatasetSpec, Registry, ValueRange
from pricestrata.session import build_session
from pricestrata.store.lake import Lake

__all__ = [
    "DATASETS",
    "DatasetSpec",
    "DatasetsFailed",
    "Lake",
    "Registry",
    "UnknownDataset",
    "UsageError",
    "ValueRange",
    "build_session",
]
