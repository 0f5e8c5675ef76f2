"""Audit the malformed and duplicate responses that ingestion does not report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, sha2, when

from pricestrata.sources.json_pages import with_document
from pricestrata.sources.tables import read_table


def audit_pages(pages: DataFrame) -> DataFrame:
    """Count total pages, malformed pages (not a JSON object or array) and exact duplicates of valid pages per run.

    Response bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    is_valid_json = isnotnull("document") & col("body").rlike(r"\A\s*[\[{]")
    response_counts = (
        with_document(pages, "string")
        .groupBy(
            "feed",
            "fetched_at",
            "request",
            when(is_valid_json, sha2("body", 256)).alias("digest"),
        )
        .agg(count("*").alias("copies"), F.min("page_id").alias("first_page"))
    )
    is_malformed = isnull("digest")
    page_count = col("copies")
    return response_counts.groupBy("feed", "fetched_at").agg(
        F.sum(page_count).alias("pages"),
        F.sum(when(is_malformed, page_count).otherwise(0)).alias("unreadable_pages"),
        F.min(when(is_malformed, col("first_page"))).alias("first_unreadable_page"),
        F.sum(when(is_malformed, 0).otherwise(page_count - 1)).alias("repeated_pages"),
    )


def audit_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed and duplicate response counts per run to help detect a failing fetcher."""
    return audit_pages(read_table(spark, data_dir, "api_pages"))
