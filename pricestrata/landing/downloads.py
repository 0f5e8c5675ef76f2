"""Load a folder of downloaded files into the landing area as a single feed run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, unix_micros, xxhash64

from pricestrata.errors import UsageError
from pricestrata.landing.area import LandingArea
from pricestrata.landing.jobs import LANDINGS, TEXT
from pricestrata.landing.text import LATIN_1_FEEDS, is_named, lines_with_replaced_bytes
from pricestrata.sources.landing import Run, land_lines, list_files
from pricestrata.store.folders import Folder, ManifestLog

ID_COLUMNS = {
    "api_pages": "page_id",
    "csv_lines": "file_id",
    "grocery_pages": "page_id",
}


def land_folder(
    area: LandingArea,
    folder: str,
    feed: str,
    fetched_at: dt.datetime | None = None,
    mode: str = "incremental",
    store: tuple[str, str | None, str] | None = None,
    encoding: str | None = None,
) -> None:
    """Load the files under a folder into the landing area, dispatching on file extension.

    A JSON file's name identifies the request: the series id for some feeds, or the search term for a grocery ``store``,
    given as (id, name, ZIP code). Text files are read in blocks, so they can be any size. ``fetched_at`` defaults to
    the latest file modification time, so reloading an unchanged folder is idempotent.
    """
    run = _register_run(area, folder, feed, fetched_at, mode)
    files = list_files(area.spark, folder, run, store)
    landing_job = next((job for job in LANDINGS if feed in job.feeds), TEXT)
    if landing_job is TEXT:
        lines = land_lines(
            area.spark,
            folder,
            run,
            encoding or ("ISO-8859-1" if feed in LATIN_1_FEEDS else "UTF-8"),
        )
        area.append("csv_lines", lines, ["file_id", "line_no"])
        area.run_log.add_notices("text_files", lines_with_replaced_bytes(lines))
        files = files.filter(~is_named(".csv", ".txt"))
    landing_job.run(area, files)


def _register_run(
    area: LandingArea, folder: str, feed: str, fetched_at: dt.datetime | None, mode: str
) -> Run:
    """Reserve an id range for a folder's files before loading, so that a rerun assigns the same ids."""
    listing = area.spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    )
    latest_mtime = unix_micros(F.max("modificationTime"))
    file_count, files_hash, mtime_micros = listing.agg(
        count("*"), bit_xor(xxhash64("path", "length")), latest_mtime
    ).first()
    fetched_at = fetched_at or dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(
        microseconds=mtime_micros or 0
    )

    manifest_log = ManifestLog(Folder(area.spark, area.data_dir) / "_landed_folders")
    manifest = manifest_log.latest()
    runs = manifest["runs"] if manifest else {}
    run_key = f"{feed} {fetched_at.timestamp()} {Folder(area.spark, folder).uri}"
    if run_key not in runs:
        table_max_ids = (
            area.table(table).agg(F.max(column)).first()[0] or 0
            for table, column in ID_COLUMNS.items()
        )
        last_id = max(manifest["last_id"] if manifest else 0, *table_max_ids)
        runs[run_key] = {"first_id": last_id + 1, "files": files_hash}
        manifest_log.add({"runs": runs, "last_id": last_id + file_count}, manifest)
    if runs[run_key]["files"] != files_hash:
        raise UsageError(
            f"{folder} had other files when it landed as this run. Land it with another fetch time."
        )
    return Run(feed, fetched_at, mode, runs[run_key]["first_id"])
