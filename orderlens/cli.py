"""Command-line interface for ``orderlens``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.pretrained import onnx_scorer, transformers_scorer
from orderlens.operators.scorers import Scorer
from orderlens.plans import dashboard, order_changes, synthesis_report
from orderlens.plans.rescoring import ScoredReviews
from orderlens.plans.workflow import STAGES, Workflow
from orderlens.queries.catalog import all_queries
from orderlens.queries.inputs import load_order_details, whole_text_scorer
from orderlens.session import build_session
from orderlens.sources.csv_files import write_csv
from orderlens.sources.exports import CsvExports, read_export, stream_export
from orderlens.sources.files import join
from orderlens.sources.results import ResultFolder
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.orders import (
    FunnelCounts,
    OrderPayments,
    OrderState,
    PersonRfm,
)
from orderlens.streaming.reviews import DailySentiment, LatestReview

# Source exports consumed by each streaming job.
_STREAM_SOURCES = {
    "order_state": ("order_updates",),
    "funnel_counts": ("order_updates",),
    "order_payments": ("raw_orders", "raw_payments"),
    "person_rfm": ("raw_orders",),
    "latest_review": ("raw_reviews",),
    "daily_sentiment": ("raw_reviews",),
}
_FOLDER_HELP = {
    "raw": "folder of the CSV exports",
    "data": "folder of the Parquet exports",
    "warehouse": "folder of the star schema",
    "results": "folder of the CSV results",
    "store": "folder in which this job keeps its table and its progress",
    "landing": "folder with a sub-folder per export, in which new Parquet files arrive",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if data was rejected, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    return (
        options.handler(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        return sub

    run = add_command("run", _run, "raw", "warehouse", "results")
    stage_group = run.add_mutually_exclusive_group()
    stage_group.add_argument("--only", choices=STAGES, help="run this stage alone")
    stage_group.add_argument("--stop-after", choices=STAGES)
    run.add_argument(
        "--from-scratch", action="store_true", help="also redo finished stages"
    )
    run.add_argument("--database", help="the warehouse's name in Spark's catalog")
    run.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXPORT", "NAME"),
        help="an export's file or folder, if it is not named <export>.csv",
    )
    run.add_argument(
        "--single-line",
        nargs="+",
        default=[],
        metavar="EXPORT",
        help="exports with no line break inside a field, whose files can be split among tasks",
    )
    run.add_argument(
        "--time-format", help="how order times are written, like 'dd/MM/yyyy HH:mm'"
    )
    add_command("synthesize", _synthesize, "warehouse", "results")
    add_command("publish", _publish, "results")

    stream = add_command("stream", _stream, "data", "landing", "store")
    stream.add_argument("job", choices=_STREAM_SOURCES)
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    rescore = add_command("rescore", _rescore, "data", "warehouse", "store")
    for sub in (run, stream, rescore):
        model_group = sub.add_mutually_exclusive_group()
        for backend, scorer in (
            ("onnx", onnx_scorer),
            ("transformers", transformers_scorer),
        ):
            model_group.add_argument(
                f"--{backend}-model",
                dest="scorer",
                type=scorer,
                metavar="MODEL",
                help="score reviews with this five-star classifier instead of the word list",
            )
        if sub is not run:
            model_group.add_argument(
                "--max-tokens",
                type=_positive_int,
                metavar="N",
                help="let the word list read only the first N tokens instead of the whole review",
            )

    upsert = add_command("upsert", _upsert, "data", "warehouse", "store")
    upsert.add_argument(
        "--publish", action="store_true", help="then replace the order fact"
    )

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=all_queries(), metavar="name")
    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    dashboard_parser = add_command("dashboard", _dashboard, "results")
    append = add_command("append", _append, "data", "warehouse")
    for sub in (query, sql, dashboard_parser, append, rescore):
        sub.add_argument(
            "--output", help="write all rows to this new folder instead of a preview"
        )
        sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of 1 or more")
    return int(text)


def _scorer(spark: SparkSession, options: argparse.Namespace) -> Scorer:
    if options.scorer:
        return options.scorer
    return replace(
        whole_text_scorer(spark, options.data), max_tokens=options.max_tokens
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the warehouse and all results from raw CSV files, resuming an interrupted run."""
    csv_options = (dict(options.file), options.single_line, options.time_format)
    workflow = Workflow(
        CsvExports(spark, options.raw, *csv_options),
        Warehouse(spark, options.warehouse, options.database),
        ResultFolder(spark, options.results),
        options.scorer,
    )
    if options.only:
        return int(not workflow.run_stage(options.only))
    return int(not workflow.run(options.stop_after, options.from_scratch))


def _synthesize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Attribute lost repeat purchases to funnel outcomes and complaints."""
    synthesis_report.run(
        Warehouse(spark, options.warehouse), ResultFolder(spark, options.results)
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish each current result under a stable file name, <result>.csv."""
    ResultFolder(spark, options.results).publish()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on Parquet exports."""
    _write_output(all_queries()[options.name](spark, options.data), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the warehouse's tables."""
    _write_output(Warehouse(spark, options.warehouse).sql(options.statement), options)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Output the metrics for the dashboard panels."""
    _write_output(dashboard.build_feed(ResultFolder(spark, options.results)), options)


def _append(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append incremental exports of new orders to the order fact table."""
    report = order_changes.append_exports(
        Warehouse(spark, options.warehouse),
        read_export(spark, options.data, "order_updates"),
        load_order_details(spark, options.data),
    )
    _write_output(report, options)
    return int(not report.filter("NOT accepted").isEmpty())


def _upsert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert incremental order exports into a current copy of the order fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    orders = order_changes.CurrentOrders(spark, options.store)
    orders.initialise(warehouse.table("fact_orders"))
    updates = read_export(spark, options.data, "order_updates")
    orders.merge(updates, load_order_details(spark, options.data))
    if options.publish:
        warehouse.replace({"fact_orders": orders.read()})


def _rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the scored review store with the order fact table, scoring only changed texts."""
    scorer = _scorer(spark, options)
    orders = Warehouse(spark, options.warehouse).table("fact_orders")
    _write_output(ScoredReviews(spark, options.store, scorer).refresh(orders), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    read_static = partial(read_export, spark, options.data)
    if options.job == "funnel_counts":
        job = FunnelCounts(spark, options.store)
        job.initialise(read_static("raw_orders"))
    elif options.job == "person_rfm":
        job = PersonRfm(
            spark,
            options.store,
            read_static("raw_customers"),
            read_static("raw_payments"),
        )
    elif options.job in ("latest_review", "daily_sentiment"):
        scorer = _scorer(spark, options)
        job_class = LatestReview if options.job == "latest_review" else DailySentiment
        job = job_class(spark, options.store, scorer)
    else:
        job = (OrderState if options.job == "order_state" else OrderPayments)(
            spark, options.store
        )
    source_names = _STREAM_SOURCES[options.job]
    streams = (
        stream_export(spark, join(options.landing, name), name) for name in source_names
    )
    job.start(*streams, every=options.every).awaitTermination()
    job.current().show(truncate=60)


def _write_output(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        df.show(100, truncate=60)
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)
