"""The jobs as commands, for a scheduler or a shell.

A command that was stopped can be given again as it was. The exit status is 0 on success,
:data:`BLOCKED` if a data check kept the tables from being published, and :data:`INCOMPLETE` if
a year failed to arrive whole.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casemart.catalog import discover_queries
from casemart.models.staging import Run
from casemart.plans import (
    category_upkeep,
    corrections,
    extract,
    full_build,
    history,
    incremental_build,
    journal,
    lake,
    load,
    schedule,
)
from casemart.quality.gate import CHECK_RESULTS
from casemart.reports import dashboard
from casemart.schemas import DELIVERED_REQUEST_SCHEMA, REQUEST_SCHEMA, Columns, to_ddl
from casemart.session import start_session
from casemart.sources.category_csv import read_lines
from casemart.sources.inputs import Inputs
from casemart.sources.landing import Landing
from casemart.sources.service import FeatureService, FetchPolicy
from casemart.storage.namespace import PRODUCTION, Namespace
from casemart.streaming.jobs import STREAM_JOBS
from casemart.streaming.runner import read_input_stream, run_available_now

EXIT_BLOCKED = 3
EXIT_INCOMPLETE = 4

_log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    return options.command(options) or 0


def _categories(options: argparse.Namespace) -> None:
    """Load the category list from its CSV file, quarantining bad lines."""
    warehouse = _open_warehouse(options)
    category_upkeep.load_category_list(
        warehouse, read_lines(warehouse.spark, options.csv)
    )


def _run(options: argparse.Namespace) -> int:
    """The scheduled job: extract and load, with the same arguments every time."""
    warehouse = _open_warehouse(options)
    accepted = schedule.extract_and_load(
        warehouse,
        options.landing,
        FeatureService(options.layer_url),
        options.years,
        _read_category_list(warehouse),
        options.run_date,
        _build_fetch_policy(options),
    )
    return _report_load_status(warehouse, accepted)


def _extract(options: argparse.Namespace) -> int:
    """Fetch the changed years from the live service into a landing folder."""
    warehouse = _open_warehouse(options)
    lacking = extract.extract(
        Landing(warehouse.spark, options.landing),
        FeatureService(options.layer_url),
        options.years,
        warehouse.read(load.LOAD_LOG),
        _build_fetch_policy(options),
    )
    for year in lacking:
        _log.warning("year %d: answers are lacking", year)
    return EXIT_INCOMPLETE if lacking else 0


def _load(options: argparse.Namespace) -> int:
    """Stage, check and merge a landing folder's new and edited requests, and record the load."""
    warehouse = _open_warehouse(options)
    landing = Landing(warehouse.spark, options.landing)
    categories = _read_category_list(warehouse)
    accepted = load.run_load(
        warehouse, landing, categories, options.run_date, options.years
    )
    return _report_load_status(warehouse, accepted)


def _merge(options: argparse.Namespace) -> int:
    """Check one run of requests in Parquet files, and merge it into the star schema."""
    warehouse = _open_warehouse(options)
    run = Run.of(_read_requests(warehouse, options.requests), options.run_date)
    accepted = incremental_build.apply_run(
        warehouse, run, _read_category_list(warehouse)
    )
    return _report_check_status(warehouse, accepted)


def _replay(options: argparse.Namespace) -> int:
    """Release a blocked run: quarantine its bad rows, and merge the rest behind later runs."""
    warehouse = _open_warehouse(options)
    run = Run.of(_read_requests(warehouse, options.requests), options.run_date)
    accepted = corrections.replay_blocked_run(
        warehouse, run, _read_category_list(warehouse)
    )
    return _report_check_status(warehouse, accepted)


def _rollback(options: argparse.Namespace) -> None:
    """Withdraw the runs of one day from the star schema, and keep all later ones."""
    corrections.roll_back_run(_open_warehouse(options), options.run_date)


def _history(options: argparse.Namespace) -> int:
    """Store the history that a rebuild reads, or apply later runs to it, or both."""
    warehouse, skipped = _open_warehouse(options), []
    if options.requests:
        history.store_history(warehouse, _read_requests(warehouse, options.requests))
    if options.changes:
        changes = _read_requests(warehouse, options.changes, DELIVERED_REQUEST_SCHEMA)
        skipped = history.update_history(warehouse, changes)
    for run_date in skipped:
        _log.warning("run %s: skipped for an unknown status", run_date)
    return EXIT_BLOCKED if skipped else 0


def _rebuild(options: argparse.Namespace) -> int:
    """Check the whole history, and replace the star schema and the report."""
    warehouse = _open_warehouse(options)
    categories = _read_category_list(warehouse)
    if options.requests:
        accepted = full_build.rebuild(
            warehouse, _read_requests(warehouse, options.requests), categories
        )
    else:
        accepted = history.rebuild_from_history(warehouse, categories)
    return _report_check_status(warehouse, accepted)


def _restore(options: argparse.Namespace) -> None:
    """Recover the star schema from the lake's journal of merged runs."""
    warehouse = _open_warehouse(options)
    source = Namespace(
        warehouse.spark, options.warehouse, options.source or options.target
    )
    corrections.restore_from_lake(warehouse, source.latest())


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current as files arrive in the folders of the input tables."""
    warehouse = _open_warehouse(options)
    inputs = Inputs(warehouse.spark, options.data)
    writer = STREAM_JOBS[options.job](
        warehouse,
        inputs,
        lambda table: read_input_stream(inputs, table, options.files_per_batch),
    )
    if options.every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=options.every).start().awaitTermination()


def _maintain(options: argparse.Namespace) -> None:
    """Archive expired lake runs, compact the tables, and print the folders no longer used."""
    warehouse = _open_warehouse(options)
    lake.archive_expired(warehouse, options.retention_days)
    journal.compact_expired(warehouse, options.retention_days)
    warehouse.compact()
    for folder in warehouse.unused_folders(options.keep_releases):
        print(folder)


def _dashboard(options: argparse.Namespace) -> None:
    """Fill the dashboard's panels from the stored monthly report."""
    _show_or_write(dashboard.panels(_open_warehouse(options)), options.output)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the published tables, each a view of its name."""
    warehouse = _open_warehouse(options)
    release = (
        warehouse.latest()
        if options.release is None
        else warehouse.release(options.release)
    )
    release.create_views()
    _show_or_write(warehouse.spark.sql(options.statement), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _show_or_write(
        discover_queries()[options.name](start_session(), options.data), options.output
    )


def _list(_options: argparse.Namespace) -> None:
    """Name the ready-made queries and say what each does."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _open_warehouse(options: argparse.Namespace) -> Namespace:
    return Namespace(start_session(), options.warehouse, options.target)


def _read_requests(
    warehouse: Namespace, path: str, columns: Columns = REQUEST_SCHEMA
) -> DataFrame:
    return warehouse.spark.read.schema(to_ddl(columns)).parquet(path)


def _build_fetch_policy(options: argparse.Namespace) -> FetchPolicy:
    return FetchPolicy(
        options.connections, options.requests_per_second, options.attempts
    )


def _read_category_list(warehouse: Namespace) -> DataFrame:
    if not warehouse.latest().has(category_upkeep.CATEGORY_LIST):
        raise SystemExit(
            f"{warehouse.path} has no category list; run 'categories' first"
        )
    return warehouse.read(category_upkeep.CATEGORY_LIST)


def _report_check_status(warehouse: Namespace, accepted: bool) -> int:
    """Log the results of the checks that ran last, and give the exit status."""
    results = warehouse.read(CHECK_RESULTS)
    last_release = results.agg(F.max("release")).scalar()
    for check in results.where(col("release") == last_release).collect():
        level = logging.WARNING if check.failures else logging.INFO
        _log.log(
            level,
            "check %s: %s, %d failing",
            check.check_name,
            check.outcome,
            check.failures,
        )
    return 0 if accepted else EXIT_BLOCKED


def _report_load_status(warehouse: Namespace, accepted: bool) -> int:
    """Log each year's outcome as well, and let a failed one show in the exit status."""
    years = warehouse.read(load.YEAR_OUTCOMES).orderBy("feed_year").collect()
    for year in years:
        _log.info(
            "year %d: %s, %d records",
            year.feed_year,
            year.outcome,
            year.record_cnt or 0,
        )
    has_gaps = any(year.outcome == "failed" for year in years)
    return _report_check_status(warehouse, accepted) or (
        EXIT_INCOMPLETE if has_gaps else 0
    )


def _show_or_write(rows: DataFrame, output: str | None) -> None:
    if output is None:
        rows.show(truncate=False)
    else:
        rows.write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    def shared(flag: str, **settings) -> argparse.ArgumentParser:
        option = argparse.ArgumentParser(add_help=False)
        option.add_argument(flag, **settings)
        return option

    stored = shared("--warehouse", required=True, help="root folder of the warehouse")
    stored.add_argument(
        "--target", default=PRODUCTION, help="namespace, such as development"
    )
    landing = shared(
        "--landing", required=True, help="folder for the service's answers"
    )
    requests = shared("--requests", required=True, help="Parquet files of requests")
    data = shared("--data", required=True, help="folder of input tables")
    dated = shared(
        "--run-date", type=date.fromisoformat, default=load.today(), help="YYYY-MM-DD"
    )
    past = shared(
        "--run-date", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
    )
    usual = FetchPolicy()
    service = shared(
        "--layer-url", required=True, help="a data set's URL, with {year} in it"
    )
    service.add_argument("--years", required=True, type=int, nargs="+")
    service.add_argument("--connections", type=int, default=usual.connections)
    service.add_argument(
        "--requests-per-second", type=float, default=usual.requests_per_second
    )
    service.add_argument("--attempts", type=int, default=usual.attempts)
    output = shared(
        "--output", help="new folder for the whole result; default: show its start"
    )

    parser = argparse.ArgumentParser(
        prog="casemart", description="A service-request warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        added.set_defaults(command=command)
        return added

    add(_categories, stored).add_argument(
        "--csv", required=True, help="the list's CSV file"
    )

    add(_run, stored, landing, service, dated)
    add(_extract, stored, landing, service)
    loading = add(_load, stored, landing, dated)
    loading.add_argument(
        "--years", type=int, nargs="+", help="default: all that have landed"
    )
    add(_merge, stored, requests, dated)
    add(_replay, stored, requests, past)
    add(_rollback, stored, past)
    add(_restore, stored).add_argument(
        "--source", help="target to read; default: the same one"
    )

    keeping = add(_history, stored)
    keeping.add_argument(
        "--requests", help="Parquet files that replace the stored history"
    )
    keeping.add_argument(
        "--changes", help="Parquet files of later requests with their run_date"
    )
    add(_rebuild, stored).add_argument("--requests", help="default: the stored history")

    streaming = add(_stream, stored, data)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument("--files-per-batch", type=int, default=1000)
    streaming.add_argument(
        "--every", help="keep running, as in '5 minutes'; default: catch up"
    )

    upkeep = add(_maintain, stored)
    upkeep.add_argument("--retention-days", type=int, default=lake.RETENTION_DAYS)
    upkeep.add_argument("--keep-releases", type=int, default=20)

    add(_dashboard, stored, output)
    asking = add(_sql, stored, output)
    asking.add_argument("statement")
    asking.add_argument(
        "--release", type=int, help="an earlier release; default: the newest"
    )

    add(_query, data, output).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    add(_list)
    return parser
