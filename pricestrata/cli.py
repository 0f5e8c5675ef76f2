"""Keep and query a lake of consumer prices. A command ends with status 1 if it finds a failure, 2 if it is misused."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricestrata.analytics.views import ANALYTICS_VIEWS
from pricestrata.clock import utc_today
from pricestrata.datasets import DATASETS, MARKET_FOOD
from pricestrata.errors import DatasetsFailed, UsageError
from pricestrata.ingest.feeds import FEEDS, LEGACY_FEEDS
from pricestrata.landing.area import LandingArea
from pricestrata.landing.downloads import land_folder
from pricestrata.plans import (
    compaction,
    deliveries,
    incremental,
    publishing,
    recovery,
    validation,
)
from pricestrata.plans.end_to_end import land_and_refresh
from pricestrata.plans.refresh import (
    RefreshOptions,
    collect_failures,
    refresh,
    refresh_report,
)
from pricestrata.registry import Registry
from pricestrata.reporting import log
from pricestrata.reports import REPORTS, ReportInputs
from pricestrata.session import build_session
from pricestrata.sources.tables import SCHEMAS
from pricestrata.store.folders import Folder
from pricestrata.store.lake import Lake, read_registry
from pricestrata.store.run_log import RunLog
from pricestrata.store.snapshots import SnapshotTable
from pricestrata.store.views import Layer, Views
from pricestrata.streaming.increments import FileStream
from pricestrata.streaming.jobs import (
    STREAMS,
    curate_market_prices,
    stream_market_prices_into,
)

OK, FAILED, MISUSED = 0, 1, 2

Args = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args)
    except (UsageError, AnalysisException) as exc:
        print(str(exc).strip().partition("\n")[0], file=sys.stderr)
        return MISUSED
    except DatasetsFailed as exc:
        _show(exc.report, args)
        return _report_failures(exc.failures)


def _land(spark: SparkSession, args: Args) -> int:
    """Add a folder of fetched files to the landed tables as one run of a feed, or of CSV lists to the catalog."""
    landing_area = LandingArea(spark, args.data, _load_registry(spark, args))
    store = args.store_id, args.store_name, args.zip_code
    land_folder(
        landing_area,
        args.folder,
        args.feed,
        args.fetched_at,
        _get_run_mode(args),
        store,
        args.encoding,
    )
    return OK


def _refresh(spark: SparkSession, args: Args) -> int:
    """Ingest the landed feeds, then validate and compact their datasets."""
    options = RefreshOptions(
        stage=args.stage,
        only=args.only,
        skip=args.skip,
        since=args.since,
        dry_run=args.dry_run,
        validate=not args.no_validate,
        compact=not args.no_compact,
        incremental=args.incremental,
        strict=args.strict,
        today=args.today,
    )
    lake = _open_lake(spark, args)
    if args.files:
        files_df = spark.read.schema(SCHEMAS["fetched_files"]).parquet(args.files)
        runs = land_and_refresh(
            lake,
            LandingArea(spark, args.data or args.lake, lake.registry),
            files_df,
            options,
        )
    else:
        read_landed_table = (
            cache(partial(_table, spark, args))
            if args.data and not args.raw_tables
            else None
        )
        runs = refresh(
            lake,
            read_landed_table,
            options,
            FEEDS + LEGACY_FEEDS if args.legacy else FEEDS,
        )
    _show(refresh_report(spark, runs), args)
    return _report_failures(collect_failures(runs))


def _append(spark: SparkSession, args: Args) -> int:
    """Check a Parquet table of normalised rows and, if it passes, store it as that day's raw batch of its mode."""
    lake = _open_lake(spark, args)
    batch_df = spark.read.parquet(args.table)
    spec = lake.registry[args.dataset]
    result = deliveries.append_batch(
        lake, spec, batch_df, _get_run_mode(args), keep_failed=args.keep_failed
    )
    print(result.verdict)
    return OK if result.verdict.passed else FAILED


def _recover(spark: SparkSession, args: Args) -> int:
    """Find damaged datasets and rebuild all snapshots whose raw files are sound."""
    result = recovery.recover(_open_lake(spark, args))
    _show(result.report, args)
    return _report_failures(result.failures)


def _notices(spark: SparkSession, args: Args) -> int:
    """List what landing or ingest passed over, from a data folder or a lake."""
    return _show(RunLog(spark, args.folder).notices(), args)


def _compact(spark: SparkSession, args: Args) -> int:
    """Rebuild curated snapshots from the raw rows."""
    job = incremental.compact_incrementally if args.incremental else compaction.compact
    outcome = job(_open_lake(spark, args), args.datasets or None)
    _show(compaction.compaction_report(spark, outcome.results.values()), args)
    return _report_failures(outcome.failures)


def _duplication(spark: SparkSession, args: Args) -> int:
    """Measure repeated raw rows without writing anything; fail above five percent."""
    outcome = compaction.measure_duplication(
        _open_lake(spark, args), args.datasets or None
    )
    _show(compaction.duplication_report(spark, outcome.results.values()), args)
    violations = {
        name: "too many repeated rows"
        for name, stats in outcome.results.items()
        if stats.over_limit
    }
    return _report_failures(outcome.failures | ({} if args.report_only else violations))


def _validate(spark: SparkSession, args: Args) -> int:
    """Check the newest raw batches; the checks of failed and of named datasets are listed."""
    results = validation.validate_store(
        _open_lake(spark, args), args.datasets or None, args.today
    )
    results_to_show = [
        result for result in results if result.has_data or args.all or args.datasets
    ]
    _show(validation.health_summary(spark, results_to_show), args)
    for result in results:
        if args.datasets or not result.passed:
            print(result)
    return OK if all(result.passed for result in results) else FAILED


def _publish(spark: SparkSession, args: Args) -> int:
    """Export the curated snapshots as a new release, unless a dataset would lose rows."""
    try:
        manifest = publishing.publish(
            _open_lake(spark, args).curated, args.target, args.force
        )
    except publishing.PublishRefusedError as exc:
        _show(publishing.row_count_regression_report(spark, exc.shrinkages), args)
        return _report_failures({"Not published": str(exc)})
    return _show(publishing.manifest_report(spark, manifest), args)


def _superseded(spark: SparkSession, args: Args) -> int:
    """List the snapshot versions in a lake or a stream's home that are not in use, for a retention job."""
    for manifests_dir in Folder(spark, args.folder).glob(
        "{curated/*,table,history/*}/_manifests"
    ):
        for path in SnapshotTable(spark, manifests_dir.parent.path).superseded():
            print(path)
    return OK


def _inventory(spark: SparkSession, args: Args) -> int:
    """List the layer, row count and date range of datasets and analytics views."""
    return _show(_build_views(spark, args).inventory(args.datasets or None), args)


def _describe(spark: SparkSession, args: Args) -> int:
    """List the columns of datasets and analytics views."""
    return _show(_build_views(spark, args).describe(args.datasets or None), args)


def _load(spark: SparkSession, args: Args) -> int:
    """Read part of a dataset."""
    load_options = {
        name: getattr(args, name)
        for name in ("series_id", "item", "start", "end", "columns", "limit")
    }
    return _show(_build_views(spark, args).load(args.dataset, **load_options), args)


def _sql(spark: SparkSession, args: Args) -> int:
    """Run a SQL statement over the views."""
    return _show(_build_views(spark, args).sql(args.statement), args)


def _report(spark: SparkSession, args: Args) -> int:
    """Run an analysis or an audit on the lake."""
    inputs = ReportInputs(
        _build_views(spark, args),
        partial(_table, spark, args),
        args.today or utc_today(),
    )
    return _show(REPORTS[args.name](inputs), args)


def _stream(spark: SparkSession, args: Args) -> int:
    """Keep a table up to date from the Parquet files that arrive in a folder."""
    stream = FileStream(
        spark,
        args.inbox,
        args.home,
        args.files_per_increment,
        args.interval,
        args.buckets,
    )
    if not args.lake:
        STREAMS[args.name](stream)
        result_df = stream.table.read()
    elif STREAMS[args.name] is curate_market_prices:
        lake = Lake.at(spark, args.lake)
        stream_market_prices_into(lake, stream)
        result_df = lake.curated.read(MARKET_FOOD.name)
    else:
        raise UsageError(f"The table of {args.name} is no dataset of a lake.")
    return OK if result_df is None else _show(result_df, args)


def _find_optional_table(
    spark: SparkSession, args: Args, name: str
) -> DataFrame | None:
    return LandingArea(spark, args.data).find(name) if args.data else None


def _table(spark: SparkSession, args: Args, name: str) -> DataFrame:
    if (df := _find_optional_table(spark, args, name)) is None:
        raise UsageError(f"This needs --data with the table {name}.")
    return df


def _get_run_mode(args: Args) -> str:
    return "backfill" if args.backfill else "incremental"


def _load_registry(spark: SparkSession, args: Args) -> Registry:
    return (
        DATASETS
        if _find_optional_table(spark, args, "dataset_registry") is None
        else read_registry(spark, args.data)
    )


def _open_lake(spark: SparkSession, args: Args) -> Lake:
    if args.raw_tables:
        return Lake.over_tables(
            spark, args.raw_tables, args.lake, _load_registry(spark, args)
        )
    return Lake.at(spark, args.lake, _load_registry(spark, args))


def _build_views(spark: SparkSession, args: Args) -> Views:
    catalog_df = _find_optional_table(spark, args, "series_catalog")
    lookups = {} if catalog_df is None else {"series_catalog": catalog_df}
    return Views(_open_lake(spark, args), args.layer, ANALYTICS_VIEWS, lookups)


def _show(df: DataFrame, args: Args) -> int:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return OK


def _report_failures(failures: Mapping[str, str]) -> int:
    for subject, reason in failures.items():
        print(f"{subject}: {reason}", file=sys.stderr)
    return FAILED if failures else OK


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    output_args.add_argument("--show", type=int, default=200, help="rows to print")

    lake_args = argparse.ArgumentParser(add_help=False, parents=[output_args])
    lake_args.add_argument(
        "--lake", required=True, help="the folder with the raw and curated layers"
    )
    lake_args.add_argument(
        "--data",
        help="the folder with the landed tables, the series catalog and the registry",
    )
    lake_args.add_argument(
        "--raw-tables", help="read raw rows from the consolidated tables in this folder"
    )

    view_args = argparse.ArgumentParser(add_help=False, parents=[lake_args])
    view_args.add_argument(
        "--layer",
        type=Layer,
        choices=list(Layer),
        default=Layer.CURATED,
        help="which rows to read",
    )

    dataset_args = argparse.ArgumentParser(add_help=False)
    dataset_args.add_argument("datasets", nargs="*", help="by default all")

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--today",
        type=dt.date.fromisoformat,
        help="work as of this day instead of the clock's",
    )

    merge_args = argparse.ArgumentParser(add_help=False)
    merge_args.add_argument(
        "--incremental",
        action="store_true",
        help="merge only new batches into the snapshots",
    )

    parser = argparse.ArgumentParser(prog="pricestrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        run: Callable[[SparkSession, Args], int],
        *parents: argparse.ArgumentParser,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(command=run)
        return subparser.add_argument

    add_arg = add_command("land", _land)
    add_arg(
        "feed",
        help="the feed that sent the files, or series_catalog for lists of tracked series",
    )
    add_arg("folder")
    add_arg("--data", required=True, help="the folder with the landed tables")
    add_arg(
        "--fetched-at",
        type=_parse_timestamp,
        help="by default when the newest file was saved",
    )
    add_arg(
        "--backfill",
        action="store_true",
        help="keep the whole history that the files hold",
    )
    add_arg(
        "--encoding",
        choices=["UTF-8", "ISO-8859-1"],
        help="of text files; by default the feed's own",
    )
    for name in ("--store-id", "--store-name", "--zip-code"):
        add_arg(name, help="of the store whose grocery searches these are")

    add_arg = add_command("refresh", _refresh, lake_args, date_args, merge_args)
    add_arg(
        "--files",
        help="first land this Parquet table of fetched files, in --data or else in the lake",
    )
    add_arg("--stage", type=int, help="run only the sources of this stage")
    add_arg(
        "--only",
        type=_parse_names,
        default=(),
        help="sources to run, separated by commas",
    )
    add_arg(
        "--skip",
        type=_parse_names,
        default=(),
        help="sources to leave out, separated by commas",
    )
    add_arg(
        "--since",
        type=_parse_timestamp,
        help="ingest only the runs fetched from this moment on",
    )
    add_arg("--dry-run", action="store_true", help="only list what would run")
    add_arg("--no-validate", action="store_true")
    add_arg("--no-compact", action="store_true")
    add_arg(
        "--strict",
        action="store_true",
        help="do not compact a dataset that fails validation",
    )
    add_arg(
        "--legacy", action="store_true", help="also ingest the older product search"
    )

    add_arg = add_command("append", _append, lake_args)
    add_arg("dataset")
    add_arg("table", help="a Parquet file or folder")
    add_arg(
        "--backfill",
        action="store_true",
        help="store it beside that day's incremental batch",
    )
    add_arg(
        "--keep-failed", action="store_true", help="store it even if it fails a check"
    )

    add_command("recover", _recover, lake_args)

    add_arg = add_command("notices", _notices, output_args)
    add_arg("folder")

    add_command("compact", _compact, lake_args, dataset_args, merge_args)

    add_arg = add_command("duplication", _duplication, lake_args, dataset_args)
    add_arg("--report-only", action="store_true", help="do not fail above the limit")

    add_arg = add_command("validate", _validate, lake_args, dataset_args, date_args)
    add_arg("--all", action="store_true", help="also list datasets without data")

    add_arg = add_command("publish", _publish, lake_args)
    add_arg("target", help="the publish folder")
    add_arg("--force", action="store_true", help="publish even if datasets lose rows")

    add_arg = add_command("superseded", _superseded)
    add_arg("folder")

    add_command("inventory", _inventory, view_args, dataset_args)
    add_command("describe", _describe, view_args, dataset_args)

    add_arg = add_command("load", _load, view_args)
    add_arg("dataset")
    add_arg(
        "--series-id", type=_parse_names, help="one id, or several separated by commas"
    )
    add_arg("--item")
    add_arg("--start", type=dt.date.fromisoformat)
    add_arg("--end", type=dt.date.fromisoformat)
    add_arg("--columns", type=_parse_names)
    add_arg("--limit", type=int)

    add_arg = add_command("sql", _sql, view_args)
    add_arg("statement")

    add_arg = add_command("report", _report, view_args, date_args)
    add_arg("name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s")

    add_arg = add_command("stream", _stream, output_args)
    add_arg("name", choices=sorted(STREAMS))
    add_arg("--inbox", required=True, help="where the files arrive")
    add_arg(
        "--home",
        required=True,
        help="where the table and the stream's progress are kept",
    )
    add_arg(
        "--lake",
        help="for market-prices: store the increments as raw batches of this lake and merge them there",
    )
    add_arg("--files-per-increment", type=int)
    add_arg(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    add_arg(
        "--buckets",
        type=int,
        default=FileStream.buckets,
        help="parts of tables that are cut by hash",
    )
    return parser
