"""Entry points for ``python -m gigatlas`` and ``spark-submit``."""

import argparse
import logging
import re
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gigatlas import schemas
from gigatlas.operators import reports, search
from gigatlas.plans import catalogue, discovery, inputs, panels, run, warehouse
from gigatlas.session import build_session
from gigatlas.settings import SPRING_2024, Settings
from gigatlas.sources import editions, jobs_table, releases, scratch
from gigatlas.sources.clean_table import read_clean_table, reclassify
from gigatlas.sources.search_index import SearchIndex
from gigatlas.sources.tables import read_table
from gigatlas.streaming.deliveries import as_one_scrape

MAX_DISPLAY_ROWS = 50


def _resolve_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    """A stored calendar, or naming any of its days, replaces the default calendar as a whole."""
    calendar = (args.collection_start, tuple(args.partial_day), tuple(args.outage_day))
    scrape = Settings(*calendar) if any(calendar) else SPRING_2024
    if args.calendar:
        scrape = inputs.with_stored_calendar(spark, args.calendar, scrape)
    return replace(scrape, horizon=args.horizon, partition_by_day=args.partition_by_day)


def _resolve_tables_dir(spark: SparkSession, args: argparse.Namespace) -> str:
    """The folder of the stored tables that a reading command is to use."""
    return (
        releases.current_release(spark, args.out).folder if args.released else args.out
    )


def _read_published_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_table.read_jobs(spark, path=f"{folder}/{jobs_table.JOBS}")


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the postings, run every analysis and export the results."""
    return run.full_analysis_run(
        spark, args.data, _resolve_settings(spark, args), args.out
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the stored clean table as the SQL table jobs."""
    clean_path = f"{args.out}/{inputs.CLEAN_TABLE}"
    path = f"{args.out}/{jobs_table.JOBS}"
    published = jobs_table.publish_jobs(spark, clean_path, path)
    return spark.createDataFrame([(published,)], "published_rows bigint")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export named reports on the published table, by default all of them."""
    names = args.names or tuple(reports.REPORTS)
    jobs = _read_published_jobs(spark, _resolve_tables_dir(spark, args))
    return warehouse.export_reports(jobs, args.out, Settings(), names)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a read-only SQL statement on the published table, and export its result as CSV."""
    _read_published_jobs(spark, _resolve_tables_dir(spark, args))
    given = (parameter.partition("=") for parameter in args.set)
    parameters = {
        name: value if has_value else None for name, has_value, value in given
    }
    path = f"{args.out}/queries/{args.name}"
    return warehouse.export_query(spark, args.statement, parameters, path)


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the clean table, the jobs table and the index anew, and switch to all three at once."""
    table = partial(read_table, spark, args.data)
    raw = table("postings")
    if args.with_rescrapes:
        raw = as_one_scrape(raw, table("rescrapes"))
    lookups = table("category_rules"), table("stop_words")
    return releases.publish(
        raw, *lookups, args.out, args.name, _resolve_settings(spark, args)
    ).contents()


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the published table with the stored clean table."""
    folder = _resolve_tables_dir(spark, args)
    clean = read_clean_table(spark, f"{folder}/{inputs.CLEAN_TABLE}")
    return reports.reconcile(clean, _read_published_jobs(spark, folder))


def _reclassify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply revised category rules to the stored tables, and log the postings that move."""
    path = f"{args.out}/{inputs.CLEAN_TABLE}"
    layout = Settings(partition_by_day=args.by_day)
    moved = reclassify(spark, path, inputs.load_taxonomy(spark, args.rules), layout)
    if SearchIndex.exists(spark, f"{args.out}/{inputs.SEARCH_INDEX}"):
        discovery.index_in_step(spark, args.out)
    if editions.get_current_edition(spark, f"{args.out}/{jobs_table.JOBS}"):
        _publish(spark, args)
    return moved


def _panels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the dashboard panels that come from a run's saved results."""
    return panels.export_panels(spark, args.out)


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recommend postings for a free-text request from the stored index."""
    row = (1, args.text, args.k, args.category, args.min_rate, not args.similarity_only)
    request = spark.createDataFrame(
        [row], schemas.to_ddl(schemas.INPUT_TABLES["search_requests"])
    )
    if problem := request.select(search.request_problem()).first()[0]:
        raise ValueError(f"invalid request: {problem}")
    index = discovery.index_in_step(spark, _resolve_tables_dir(spark, args))
    return search.recommend_postings(index, request).drop("request_id").orderBy("rank")


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job by name. One that stores nothing itself has its rows exported as CSV."""
    job = catalogue.JOBS[args.name]
    if catalogue.accepts_out_dir(args.name):
        return job(spark, args.data, _resolve_settings(spark, args), args.out)
    return inputs.export_csv_table(
        job(spark, args.data, _resolve_settings(spark, args)), args.out, args.name
    )


def _plain_name(text: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", text):
        raise argparse.ArgumentTypeError("use only letters, digits, '.', '-' and '_'")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gigatlas", description="Analytics for job postings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, reads_data: bool = False, **options) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, **options
        )
        added.set_defaults(action=action)
        added.add_argument(
            "--out", required=True, help="folder of the stored tables and exports"
        )
        if reads_data:
            added.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            added.add_argument(
                "--horizon", type=int, default=Settings.horizon, help="days ahead"
            )
            added.add_argument(
                "--partition-by-day", action="store_true", help="the clean table"
            )
            day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
            added.add_argument("--collection-start", **day)
            added.add_argument("--partial-day", action="append", default=[], **day)
            added.add_argument("--outage-day", action="append", default=[], **day)
            added.add_argument(
                "--calendar", help="these days as detect_collection_window stored"
            )
        return added

    def reading_command(action) -> argparse.ArgumentParser:
        added = command(action)
        added.add_argument(
            "--released", action="store_true", help="read the current release"
        )
        return added

    command(_analyse, reads_data=True)
    command(_publish)
    reading_command(_report).add_argument(
        "names", nargs="*", help=", ".join(reports.REPORTS)
    )
    reading_command(_verify)
    command(_panels)

    query = reading_command(_query)
    query.add_argument(
        "statement", help="a query on the table jobs, with parameters as :name"
    )
    query.add_argument(
        "--name", type=_plain_name, default="result", help="name of the export"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME[=VALUE]",
        help="null without a value",
    )

    release = command(_release, reads_data=True)
    release.add_argument(
        "name", type=_plain_name, help="use the same name to resume a release"
    )
    release.add_argument(
        "--with-rescrapes", action="store_true", help="include later deliveries"
    )

    revise = command(_reclassify)
    revise.add_argument(
        "--rules", required=True, help="folder of the revised category_rules"
    )
    revise.add_argument("--partition-by-day", action="store_true", dest="by_day")

    recommend = reading_command(_recommend)
    recommend.add_argument("text")
    recommend.add_argument("-k", type=int, default=15)
    recommend.add_argument("--category")
    recommend.add_argument("--min-rate", type=float)
    recommend.add_argument("--similarity-only", action="store_true")

    listing = "\n".join(
        f"  {name}: {catalogue.get_job_description(name)}" for name in catalogue.JOBS
    )
    job = command(
        _job,
        reads_data=True,
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=catalogue.JOBS, metavar="name")
    return parser


def execute(spark: SparkSession, argv: Sequence[str]) -> int:
    """Run a command and show its rows. The status is 1 for a failed check and 2 for bad input."""
    args = _build_parser().parse_args(argv)
    try:
        rows = args.action(spark, args)
    except (FileNotFoundError, LookupError, ValueError) as problem:
        print(f"gigatlas: {problem}", file=sys.stderr)
        return 2
    is_check = "passed" in rows.columns
    rows = scratch.materialise(rows, "checks") if is_check else rows
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
    return 1 if is_check and not rows.filter("NOT passed").isEmpty() else 0


def main() -> int:
    # Parsed once before Spark starts, so that help and usage errors come at once.
    _build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gigatlas").setLevel(logging.INFO)
    spark = build_session()
    try:
        return execute(spark, sys.argv[1:])
    finally:
        scratch.clear(spark)
