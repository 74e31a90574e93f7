"""Command-line interface: ``python -m tillwise <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise import defaults
from tillwise.clustering.hierarchy import LINKAGES
from tillwise.clustering.model import Model
from tillwise.operators.reporting import standard_actions
from tillwise.plans.catalogue import discover_jobs
from tillwise.plans.charts import write_charts
from tillwise.plans.ingest import features_from_lines
from tillwise.plans.reports import write_reports
from tillwise.plans.segmentation import RunSettings, SegmentationRun
from tillwise.runtime.session import build_session, local_session
from tillwise.schemas import TABLES
from tillwise.sources.csv_exports import read_lines, read_numbered_lines, stream_lines
from tillwise.sources.outputs import OutputFolder
from tillwise.sources.tables import read_parquet
from tillwise.streaming import jobs as feed_jobs
from tillwise.streaming.conversion import SignupConversion, union_signups_and_orders
from tillwise.streaming.feeds import FeedJob, stream_feed
from tillwise.streaming.ingest import OrderFileIngest
from tillwise.streaming.monitoring import QualityCounters

_ORDER_FEED_JOBS = {
    "clean": feed_jobs.order_cleaning,
    "rfm": feed_jobs.rfm_state,
    "scores": feed_jobs.segment_scoring,
    "weekly-spend": feed_jobs.weekly_segment_spend,
}

_JOB_SETTINGS = "snapshot_date snapshot_dates period k starts seed features draws draw_pct linkage".split()


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = local_session(options.local) if options.local else build_session()
    options.action(OutputFolder.at(spark, options.output), options)


def _run(output: OutputFolder, options: Namespace) -> None:
    """Segment customers: clean, build features, choose and fit models, profile and test."""
    settings = RunSettings(
        options.customers,
        options.orders,
        options.format,
        options.snapshot_date,
        options.k,
        options.seed,
        options.alpha,
    )
    run = SegmentationRun(settings, output, options.resume)
    run.execute()
    write_charts(output)
    run.control_totals().show(truncate=False)


def _reports(output: OutputFolder, options: Namespace) -> None:
    """Write the Markdown reports of the run in the output folder."""
    if options.actions:
        actions_df = read_parquet(
            output.spark, options.actions, TABLES["segment_actions"]
        )
    else:
        actions_df = standard_actions(output.spark)
    write_reports(output, actions_df).drop("markdown").show(truncate=False)


def _features(output: OutputFolder, options: Namespace) -> None:
    """Turn a customer and an order CSV export into a feature CSV."""
    customer_lines_df = read_numbered_lines(output.spark, options.customers)
    order_lines_df = read_lines(output.spark, options.orders)
    features_from_lines(
        customer_lines_df, order_lines_df, output, options.snapshot_date
    )


def _score(output: OutputFolder, options: Namespace) -> None:
    """Score a Parquet feature table with a model from the output folder of an earlier job."""
    model = Model.load(OutputFolder.at(output.spark, options.model), options.kind)
    scores_df = model.score(output.spark.read.parquet(options.features))
    output.write_snapshot("scores", options.snapshot_date, scores_df)


def _job(output: OutputFolder, options: Namespace) -> None:
    """Run one ready-made job on a folder of tables and store its result under results/."""
    job = discover_jobs()[options.name]
    kwargs = _get_job_kwargs(job, options)
    if "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = output.root
    result_df = job(output.spark, options.data, **kwargs)
    output.write_table(f"results/{options.name}", result_df).show()


def _stream_orders(output: OutputFolder, options: Namespace) -> None:
    """Follow the order feed, starting from the tables of the last batch run."""
    job_factory = _ORDER_FEED_JOBS[options.name]
    job = job_factory(output, options.data, **_get_job_kwargs(job_factory, options))
    _run_stream(
        job, stream_feed(output.spark, options.orders, "transaction_feed"), options
    )


def _stream_quality(output: OutputFolder, options: Namespace) -> None:
    """Count the faults in the order feed per day."""
    orders_df = stream_feed(output.spark, options.orders, "transaction_feed")
    _run_stream(QualityCounters(output), orders_df, options)


def _stream_csv(output: OutputFolder, options: Namespace) -> None:
    """Load order CSV files as they land in a folder."""
    _run_stream(
        OrderFileIngest(output), stream_lines(output.spark, options.orders), options
    )


def _stream_signups(output: OutputFolder, options: Namespace) -> None:
    """Track whether customers who sign up after the snapshot go on to buy."""
    changes_df = stream_feed(output.spark, options.customers, "customer_feed")
    orders_df = stream_feed(output.spark, options.orders, "transaction_feed")
    job = SignupConversion(output, options.snapshot_date)
    _run_stream(job, union_signups_and_orders(changes_df, orders_df), options)


def _get_job_kwargs(job: Callable, options: Namespace) -> dict[str, object]:
    """Return the supplied job settings as keyword arguments; exit if any is unsupported."""
    kwargs = {name: vars(options).get(name) for name in _JOB_SETTINGS}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    for name in kwargs:
        if name not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.name} does not take --{name.replace('_', '-')}")
    return kwargs


def _parse_period(text: str) -> defaults.Period:
    return defaults.Period(*map(date.fromisoformat, text.split("/")))


def _run_stream(job: FeedJob, stream_df: DataFrame, options: Namespace) -> None:
    job.start(stream_df, options.interval).awaitTermination()
    job.result().show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwise", description="Customer segmentation on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*path_options, "output"):
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    run = add_command("run", _run, "customers", "orders")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument(
        "--k", type=int, default=defaults.SEGMENT_COUNT, help="number of segments"
    )
    run.add_argument("--seed", type=int, default=defaults.SEED)
    run.add_argument(
        "--alpha", type=float, default=defaults.ALPHA, help="false-discovery rate"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )

    reports = add_command("reports", _reports)
    reports.add_argument(
        "--actions", metavar="PATH", help="table of actions per segment name"
    )

    features = add_command("features", _features, "customers", "orders")
    score = add_command("score", _score, "model", "features")
    score.add_argument("--kind", choices=["kmeans", "scoring"], default="kmeans")

    job = add_command("job", _job, "data")
    job.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="one of: %(choices)s"
    )
    job.add_argument("--snapshot-date", type=date.fromisoformat)
    job.add_argument(
        "--snapshot-dates", type=date.fromisoformat, nargs="+", metavar="DATE"
    )
    job.add_argument("--k", type=int, help="number of segments")
    job.add_argument("--starts", type=int, help="k-means starts per fit")
    job.add_argument("--seed", type=int)
    job.add_argument("--features", type=lambda text: text.split(","), metavar="A,B,...")
    job.add_argument("--draws", type=int, help="number of stability draws")
    job.add_argument(
        "--draw-pct", type=int, help="percentage of the customers in each draw"
    )
    job.add_argument("--linkage", choices=LINKAGES)

    orders = add_command("stream-orders", _stream_orders, "data", "orders")
    orders.add_argument("name", choices=_ORDER_FEED_JOBS)
    quality = add_command("stream-quality", _stream_quality, "orders")
    csv = add_command("stream-csv", _stream_csv, "orders")
    signups = add_command("stream-signups", _stream_signups, "customers", "orders")

    for snapshot_parser in (run, features, score, signups):
        snapshot_parser.add_argument(
            "--snapshot-date", type=date.fromisoformat, default=defaults.SNAPSHOT_DATE
        )
    for period_parser in (job, orders):
        period_parser.add_argument(
            "--period",
            type=_parse_period,
            metavar="START/END",
            help="the last and next snapshot dates",
        )
    for stream_parser in (orders, quality, csv, signups):
        stream_parser.add_argument(
            "--interval", help="such as '5 minutes'; by default catch up and stop"
        )
    return parser
