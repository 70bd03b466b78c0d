"""Command-line interface: run a job against a warehouse, or a query over raw tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from railreach.catalog import get_all_queries
from railreach.plans.departure_sheets import refresh_sheets, store_timetable
from railreach.plans.poi_refresh import refresh_pois
from railreach.plans.publication import publish_timetable
from railreach.plans.request_batch import answer_requests, total_demand
from railreach.plans.timetable_refresh import refresh_timetable
from railreach.plans.warehouse_refresh import refresh_dashboard, refresh_warehouse
from railreach.session import build_session
from railreach.sources.warehouse import CheckFailedError, Warehouse

log = logging.getLogger(__name__)

# Command name -> (job, help text for its source argument, or None if it reads only the warehouse).
JOBS = {
    "refresh-timetable": (
        refresh_timetable,
        "landing folder with gtfs/ and emissions/",
    ),
    "refresh-pois": (refresh_pois, "folder of JSON-LD files"),
    "refresh-warehouse": (refresh_warehouse, "folder of raw tables"),
    "refresh-dashboard": (refresh_dashboard, None),
    "store-timetable": (store_timetable, "folder of raw tables"),
    "refresh-sheets": (refresh_sheets, None),
    "publish": (publish_timetable, "folder of raw tables"),
    "answer": (answer_requests, "Parquet table of requests"),
    "demand": (total_demand, "Parquet table of requests"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a data quality check blocked publishing any table."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railreach").setLevel(logging.INFO)
    return options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railreach", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, source_help) in JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_doc_summary(job))
        if source_help:
            job_parser.add_argument(
                "sources", nargs=1, metavar="source", help=source_help
            )
        job_parser.add_argument("warehouse", help="folder of published tables")
        job_parser.add_argument(
            "--run-id", help="give the id of a stopped run to resume it"
        )
        job_parser.add_argument(
            "--strict", action="store_true", help="stop at the first failed check"
        )
        job_parser.set_defaults(run=_run_job, job=job, sources=[])

    subparsers.add_parser("list", help="List the queries.").set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help="Run one query, and show or write its rows."
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("source", help="folder of raw tables")
    query_parser.add_argument("--output", help="new folder for the rows, as Parquet")
    query_parser.set_defaults(run=_run_query)
    return parser


def _run_job(options: argparse.Namespace) -> int:
    warehouse = Warehouse(
        build_session(), options.warehouse, options.run_id, options.strict
    )
    log.info("Run %s", warehouse.run_id)
    try:
        options.job(*options.sources, warehouse).show(truncate=False)
    except CheckFailedError as error:
        log.error("%s", error)
    return 1 if warehouse.findings else 0


def _list_queries(_: argparse.Namespace) -> int:
    for name, query in get_all_queries().items():
        print(f"{name:30}{_get_doc_summary(query)}")
    return 0


def _run_query(options: argparse.Namespace) -> int:
    result_df = get_all_queries()[options.name](build_session(), options.source)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _get_doc_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]
