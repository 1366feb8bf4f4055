"""CLI command handlers. Each resolves its job's lake paths and runs the job."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from curbline.cli.options import command
from curbline.feeds import FEEDS, feed_named
from curbline.months import Month, month_due, monthly_run_dates
from curbline.operators.trips import to_delivery_columns
from curbline.plans import (
    aggregation,
    compaction,
    curation,
    durations,
    following,
    landing,
    publishing,
    training,
)
from curbline.plans.auditing import audit_months, repair_months
from curbline.plans.chain import run_pipeline
from curbline.plans.late_trips import merge_delivery
from curbline.plans.reissues import land_editions, summarize_editions
from curbline.plans.scoring import predict_week, score_months
from curbline.queries import demand, models, quality, routes, summaries, tables, trips
from curbline.sources.archive import Archive
from curbline.sources.errors import MonthMissing
from curbline.sources.model_store import ModelStore
from curbline.sources.raw import read_trips
from curbline.sources.tables import open_table
from curbline.streaming import running
from curbline.streaming.arrival import aggregate_arrivals
from curbline.streaming.closing import publish_closed_hours
from curbline.streaming.distinct import store_distinct_trips
from curbline.streaming.files import Pace
from curbline.streaming.landing import land_arrivals

_FEED_OPTIONS = ("--lake", "--dataset")
_MONTH_OPTIONS = ("--month", "--run-date")
_MONTH_RANGE_OPTIONS = ("--first", "--last")
_RETRY_OPTIONS = ("--retries", "--retry-pause")
_INGEST_OPTIONS = ("--source", *_RETRY_OPTIONS, "--at-once", "--refresh")
_TRAINING_OPTIONS = (*_FEED_OPTIONS, "--run-date", "--artifacts", "--overwrite")
_STREAM_OPTIONS = (*_FEED_OPTIONS, "--inbox", "--interval")


class AuditFailed(RuntimeError):
    """Raised when the analytical table is inconsistent with the raw table."""


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public :mod:`curbline.queries` functions that build a DataFrame, keyed by name."""
    return {
        name: function
        for module in (trips, summaries, quality, demand, routes, tables, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }


def _get_table_paths(args: Namespace) -> tuple[str, str]:
    """Return the root paths of the raw and analytical tables."""
    return args.lake.raw(args.dataset), args.lake.analytical(args.dataset)


def _get_derived_paths(args: Namespace, suffix: str) -> tuple[str, str]:
    """Return the table path and job state path for one of the feed's derived tables."""
    return args.lake.analytical(f"{args.dataset}_{suffix}"), args.lake.state(
        f"{args.dataset}_{suffix}"
    )


def _get_artifacts_path(args: Namespace) -> str:
    return args.artifacts or args.lake.artifacts


def _zones(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.zones)
        if args.zones
        else Archive(spark, args.lake.root).zones()
    )


def _resolve_month(args: Namespace) -> Month:
    return args.month or month_due(args.run_date)


def _read_raw_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the raw partition for the command's target month."""
    raw_table = open_table(spark, args.lake.raw(args.dataset))
    month = _resolve_month(args)
    raw_table.require(month)
    return to_delivery_columns(raw_table.read([month]))


def _get_analytical_path(args: Namespace) -> str:
    return args.analytical or args.lake.analytical(args.dataset)


def _run_training_job(
    job: Callable, spark: SparkSession, args: Namespace, **job_kwargs
):
    save_kwargs = {"name": args.dataset, "overwrite": args.overwrite}
    return job(
        spark,
        _get_analytical_path(args),
        _get_artifacts_path(args),
        args.run_date,
        **save_kwargs,
        **job_kwargs,
    )


def _get_streaming_kwargs(args: Namespace) -> dict:
    return {"feed": feed_named(args.dataset), "pace": Pace(args.interval)}


def _write_output(df: DataFrame, args: Namespace) -> Iterable:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
    return []


def _patience(args: Namespace) -> dict:
    return {"retries": args.retries, "retry_pause": args.retry_pause}


def _get_backfill_kwargs(args: Namespace) -> dict:
    return {"refresh": args.refresh, "at_once": args.at_once, **_patience(args)}


def _collect_reports(job: Callable, *job_args, **job_kwargs) -> Iterable:
    """Run a multi-month job, yielding every month's report before re-raising any failure."""
    try:
        yield from job(*job_args, **job_kwargs)
    except (landing.LandingFailed, aggregation.AggregationFailed) as exc:
        yield from exc.reports
        raise


def _run_backfill_job(job: Callable, args: Namespace, *job_args) -> Iterable:
    return _collect_reports(
        job, *job_args, replace=args.replace, **_get_backfill_kwargs(args)
    )


def _run_summary_job(
    job: Callable, args: Namespace, *job_args, **job_kwargs
) -> Iterable:
    return _collect_reports(
        job, *job_args, dataset=args.dataset, **_patience(args), **job_kwargs
    )


@command(*_FEED_OPTIONS, *_INGEST_OPTIONS, "--run-date", "--since", "--replace")
def land(spark: SparkSession, args: Namespace) -> Iterable:
    """Ingest the month due on the run date, or backfill all runs since an earlier date."""
    feed = args.dataset
    paths = (args.source, args.lake.root)
    if args.since is None:
        return [
            landing.land_due_month(
                spark, feed, args.run_date, *paths, **_patience(args)
            )
        ]
    run_dates = monthly_run_dates(args.since, args.run_date)
    return _run_backfill_job(landing.land_runs, args, spark, feed, run_dates, *paths)


@command(
    "--lake", *_INGEST_OPTIONS, *_MONTH_RANGE_OPTIONS, "--last-csv-year", "--replace"
)
def land_history(spark: SparkSession, args: Namespace) -> Iterable:
    """Ingest historical yellow taxi months from CSV and Parquet into a common schema."""
    months = args.first.through(args.last)
    paths = (args.source, args.lake.root)
    return _run_backfill_job(
        landing.land_history, args, spark, months, *paths, args.last_csv_year
    )


@command("--lake", "--datasets", *_INGEST_OPTIONS, *_MONTH_RANGE_OPTIONS)
def land_feeds(spark: SparkSession, args: Namespace) -> Iterable:
    """Backfill several feeds concurrently and report each month; fail if any ingestion fails."""
    month_range = (args.first, args.last)
    paths = (args.source, args.lake.root)
    reports = landing.land_feeds(
        spark, args.datasets, *month_range, *paths, **_get_backfill_kwargs(args)
    )
    yield from reports
    landing.raise_on_failure(reports)


@command(*_FEED_OPTIONS, *_MONTH_OPTIONS, "--keep-strays")
def aggregate(spark: SparkSession, args: Namespace) -> Iterable:
    """Aggregate one month of raw data."""
    month = _resolve_month(args)
    job_kwargs = {"dataset": args.dataset, "keep_strays": args.keep_strays}
    return aggregation.aggregate_month(
        spark, *_get_table_paths(args), month.year, month.month, **job_kwargs
    )


@command(*_FEED_OPTIONS, *_MONTH_RANGE_OPTIONS, *_RETRY_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> Iterable:
    """Aggregate the ingested months in a range that have no output yet."""
    return _run_summary_job(
        aggregation.backfill,
        args,
        spark,
        args.first,
        args.last,
        *_get_table_paths(args),
    )


@command(*_FEED_OPTIONS, *_MONTH_RANGE_OPTIONS, "--repair")
def audit(spark: SparkSession, args: Namespace) -> Iterable:
    """Check the analytical table against the raw table; fail if months are stale or missing."""
    findings = audit_months(
        spark, args.first, args.last, *_get_table_paths(args), dataset=args.dataset
    )
    yield from findings
    failed_months = [finding.month for finding in findings if not finding.is_ok]
    if args.repair:
        yield from repair_months(
            spark, failed_months, *_get_table_paths(args), dataset=args.dataset
        )
    elif failed_months:
        raise AuditFailed(f"stale or missing: {', '.join(map(str, failed_months))}")


@command(*_FEED_OPTIONS, *_MONTH_OPTIONS)
def merge(spark: SparkSession, args: Namespace) -> Iterable:
    """Merge one raw month into an hourly table that counts late-arriving trips by event time."""
    paths = _get_derived_paths(args, "merged")
    feed = feed_named(args.dataset)
    return [
        merge_delivery(_read_raw_month(spark, args), _resolve_month(args), *paths, feed)
    ]


@command(*_FEED_OPTIONS, "--editions")
def reissue(spark: SparkSession, args: Namespace) -> Iterable:
    """Apply republished months to the raw and analytical tables."""
    revisions_df = spark.read.parquet(args.editions)
    feed = feed_named(args.dataset)
    raw_root, analytical_root = _get_table_paths(args)
    land_editions(revisions_df, raw_root, feed)
    return summarize_editions(revisions_df, analytical_root, feed)


@command(*_FEED_OPTIONS, "--editions", "--required-share")
def publish(spark: SparkSession, args: Namespace) -> Iterable:
    """Publish revisions that cover enough days of their month, and quarantine the rest."""
    paths = (args.lake.raw(args.dataset), args.lake.held_editions(args.dataset))
    revisions_df = spark.read.parquet(args.editions)
    feed = feed_named(args.dataset)
    return publishing.publish_revisions(revisions_df, *paths, args.required_share, feed)


@command(*_FEED_OPTIONS, "--raw", *_RETRY_OPTIONS)
def follow(spark: SparkSession, args: Namespace) -> Iterable:
    """Aggregate new or changed raw months without writing to the raw table."""
    raw_root, analytical_root = _get_table_paths(args)
    return _run_summary_job(
        following.follow_lake, args, spark, args.raw or raw_root, analytical_root
    )


@command(*_FEED_OPTIONS, "--target-rows")
def compact(spark: SparkSession, args: Namespace) -> Iterable:
    """Compact the raw table's small files into fewer, larger files."""
    return compaction.compact(spark, args.lake.raw(args.dataset), args.target_rows)


@command(*_FEED_OPTIONS, *_MONTH_OPTIONS, "--zones")
def screen(spark: SparkSession, args: Namespace) -> Iterable:
    """Split one raw month into accepted and quarantined trips."""
    raw_df = _read_raw_month(spark, args)
    zones_df = _zones(spark, args)
    month = _resolve_month(args)
    root = args.lake.screened(args.dataset)
    feed = feed_named(args.dataset)
    outputs = curation.screen_trips(raw_df, zones_df, root, feed, [month])
    return [
        f"{t.root}: {t.row_counts([month])[month]}"
        for t in (outputs.accepted, outputs.quarantined)
    ]


@command("--lake", *_MONTH_OPTIONS)
def unify(spark: SparkSession, args: Namespace) -> Iterable:
    """Write one month of raw data to the unified table, from every feed that has that month."""
    month = _resolve_month(args)
    raw_tables = {f.name: open_table(spark, args.lake.raw(f.name)) for f in FEEDS}
    dfs_by_feed = {
        name: to_delivery_columns(t.read([month]))
        for name, t in raw_tables.items()
        if month in t
    }
    if not dfs_by_feed:
        raise MonthMissing(f"no feed has {month} in {args.lake.raw_tables}")
    curation.publish_unified(dfs_by_feed, args.lake.unified)
    return [f"{name}: {month}" for name in dfs_by_feed]


@command(*_TRAINING_OPTIONS, "--analytical", "--through")
def train(spark: SparkSession, args: Namespace) -> Iterable:
    """Train, evaluate and save the demand model using an 80/20 train/test split of all history."""
    return [_run_training_job(training.train, spark, args, through=args.through)]


@command(*_TRAINING_OPTIONS, "--analytical")
def tune(spark: SparkSession, args: Namespace) -> Iterable:
    """Tune the forest's hyperparameters by cross-validation, refit on all rows, and save it."""
    return [_run_training_job(training.tune, spark, args)]


@command(*_TRAINING_OPTIONS, "--analytical", "--through")
def retrain(spark: SparkSession, args: Namespace) -> Iterable:
    """Train a challenger, and promote it if it beats the current model on the latest month."""
    return _run_training_job(training.retrain, spark, args, through=args.through)


@command(*_TRAINING_OPTIONS, "--output")
def train_zones(spark: SparkSession, args: Namespace) -> Iterable:
    """Train and save a model of total pickups per zone and hour; evaluate on the latest month."""
    raw_table = open_table(spark, args.lake.raw(args.dataset))
    history = (read_trips(raw_table, feed=feed_named(args.dataset)), raw_table.months())
    save_kwargs = {"name": f"{args.dataset}_zones", "overwrite": args.overwrite}
    comparison_df = training.train_zone_model(
        *history, _get_artifacts_path(args), args.run_date, **save_kwargs
    )
    return _write_output(comparison_df, args)


@command(*_TRAINING_OPTIONS)
def train_durations(spark: SparkSession, args: Namespace) -> Iterable:
    """Train and save the trip duration model, and evaluate it on the latest month."""
    raw_table = open_table(spark, args.lake.raw(args.dataset))
    trips_df = read_trips(raw_table, feed=feed_named(args.dataset))
    save_kwargs = {"name": f"{args.dataset}_durations", "overwrite": args.overwrite}
    return [
        durations.train_duration_model(
            trips_df, _get_artifacts_path(args), args.run_date, **save_kwargs
        )
    ]


@command(*_FEED_OPTIONS, "--artifacts", "--model-date")
def promote(spark: SparkSession, args: Namespace) -> Iterable:
    """Promote a saved demand model, or show the current model."""
    store = ModelStore(spark, _get_artifacts_path(args), args.dataset)
    if args.model_date:
        store.promote(args.model_date)
    current = store.require_current()
    return [f"{current}: {store.card(current)}"]


@command(*_FEED_OPTIONS, "--zones", "--artifacts", "--model-date", "--output")
def predict(spark: SparkSession, args: Namespace) -> Iterable:
    """Predict demand for every listed zone, weekday and hour with a saved model."""
    zones_df = _zones(spark, args)
    return _write_output(
        predict_week(
            zones_df, _get_artifacts_path(args), args.model_date, args.dataset
        ),
        args,
    )


@command(*_FEED_OPTIONS, "--analytical", "--artifacts", "--months")
def score(spark: SparkSession, args: Namespace) -> Iterable:
    """Write each month's hourly counts with predictions from the model active at the time."""
    paths = (
        _get_analytical_path(args),
        _get_artifacts_path(args),
        args.lake.predictions(args.dataset),
    )
    return score_months(spark, *paths, args.months, name=args.dataset)


@command(*_FEED_OPTIONS, "--source", *_MONTH_RANGE_OPTIONS, "--run-date")
def run_all(spark: SparkSession, args: Namespace) -> Iterable:
    """Ingest, aggregate and train in one run, and reconcile each month's row counts."""
    months = args.first.through(args.last)
    reconciliation_df = run_pipeline(
        spark, months, args.source, args.lake.root, args.run_date, dataset=args.dataset
    )
    return sorted(reconciliation_df.collect())


@command(*_FEED_OPTIONS, "--interval", *_RETRY_OPTIONS)
def watch(spark: SparkSession, args: Namespace) -> Iterable:
    """Recompute aggregates for months with new or overwritten raw files."""
    state_root = args.lake.state(f"watch_{args.dataset}")
    trigger = Pace(args.interval)
    return _run_summary_job(
        aggregate_arrivals,
        args,
        spark,
        *_get_table_paths(args),
        state_root,
        pace=trigger,
    )


@command(*_STREAM_OPTIONS)
def stream_raw(spark: SparkSession, args: Namespace) -> Iterable:
    """Append incoming files to the feed's raw table."""
    land_arrivals(
        spark, {args.dataset: args.inbox}, args.lake.root, Pace(args.interval)
    )
    return []


@command(*_STREAM_OPTIONS)
def stream_hours(spark: SparkSession, args: Namespace) -> Iterable:
    """Maintain hourly aggregates, updating them when late trips arrive."""
    paths = _get_derived_paths(args, "running")
    return running.maintain_hourly_stats(
        spark, args.inbox, *paths, **_get_streaming_kwargs(args)
    )


@command(*_STREAM_OPTIONS, "--wait-hours")
def stream_closed_hours(spark: SparkSession, args: Namespace) -> Iterable:
    """Publish each finalized hourly window once, and store late-arriving trips separately."""
    table_root, state_root = _get_derived_paths(args, "closed")
    paths = (table_root, args.lake.missed_trips(args.dataset), state_root)
    allowed_lateness = timedelta(hours=args.wait_hours)
    return publish_closed_hours(
        spark, args.inbox, *paths, wait=allowed_lateness, **_get_streaming_kwargs(args)
    )


@command(*_STREAM_OPTIONS)
def stream_zones(spark: SparkSession, args: Namespace) -> Iterable:
    """Maintain demand per zone over a one-hour window that slides every 15 minutes."""
    paths = _get_derived_paths(args, "zone_windows")
    return running.maintain_zone_windows(
        spark, args.inbox, *paths, **_get_streaming_kwargs(args)
    )


@command(*_STREAM_OPTIONS)
def stream_distinct(spark: SparkSession, args: Namespace) -> Iterable:
    """Deduplicate and store incoming records, and maintain their daily counts."""
    paths = (
        args.lake.distinct_records(args.dataset),
        *_get_derived_paths(args, "distinct"),
    )
    return store_distinct_trips(
        spark, args.inbox, *paths, **_get_streaming_kwargs(args)
    )


@command("--lake", "--inbox", "--reissue-inbox", "--interval")
def stream_editions(spark: SparkSession, args: Namespace) -> Iterable:
    """Maintain daily zone counts from the latest revision of each yellow taxi month."""
    input_paths = (args.inbox, args.reissue_inbox)
    table_name = "yellow_editions"
    paths = (args.lake.analytical(table_name), args.lake.state(table_name))
    return running.maintain_revision_counts(
        spark, *input_paths, *paths, pace=Pace(args.interval)
    )


@command(*_STREAM_OPTIONS, "--artifacts", "--model-date")
def stream_scores(spark: SparkSession, args: Namespace) -> Iterable:
    """Maintain hourly counts of incoming trips with predictions from a saved model."""
    paths = (*_get_derived_paths(args, "scores"), _get_artifacts_path(args))
    return running.maintain_scores(
        spark, args.inbox, *paths, args.model_date, **_get_streaming_kwargs(args)
    )


@command(
    "--output",
    name={"choices": sorted(reports()), "metavar": "NAME", "help": "%(choices)s"},
    folder={"help": "an archive folder, or the root of a lake"},
)
def report(spark: SparkSession, args: Namespace) -> Iterable:
    """Generate a report from an archive or a lake."""
    return _write_output(reports()[args.name](spark, args.folder), args)
