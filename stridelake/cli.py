"""Keep a warehouse of race results current, check it, and run reports."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from stridelake.operators.cleaning import CleaningRules
from stridelake.operators.profiling import preview
from stridelake.operators.validation import find_invariant_violations
from stridelake.plans import find_jobs
from stridelake.schema import DEFAULT_HOST
from stridelake.session import build_session
from stridelake.sources.store import Store
from stridelake.sources.workspace import materialize
from stridelake.warehouse.audit import audit_tables
from stridelake.warehouse.incremental import ALL_TABLES, Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. The master URL and Spark config come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the tables and their streams' progress",
    )
    common.add_argument(
        "--prefix", default="", help="put before the namespaces bronze, silver and gold"
    )
    common.add_argument(
        "--host",
        help=f"the country of the host mart (default: as before, at first {DEFAULT_HOST})",
    )

    refresh = add_command("refresh", _refresh, common)
    refresh.add_argument(
        "--landing", required=True, help="the folder in which CSV result files land"
    )
    refresh.add_argument(
        "--countries",
        required=True,
        help="the CSV file of country_code and country_name",
    )
    refresh.add_argument(
        "--max-files-per-batch", type=int, help="load a backlog in several deliveries"
    )
    refresh.add_argument(
        "--cross-period-dates",
        action="store_true",
        help="read date ranges across months correctly",
    )
    add_command("retract", _retract, common).add_argument(
        "source_file", help="the file's name, as bronze has it"
    )
    rules = add_command("change-rules", _change_rules, common)
    rules.add_argument(
        "--cross-period-dates",
        action=argparse.BooleanOptionalAction,
        help="read ranges across months",
    )
    rules.add_argument(
        "--standard-hosts",
        action=argparse.BooleanOptionalAction,
        help="standardise host codes",
    )
    rules.add_argument(
        "--earliest-year", type=int, help="drop the results of earlier years"
    )
    show = add_command("show", _show, common)
    show.add_argument(
        "table",
        choices=ALL_TABLES,
        metavar="table",
        help="the name of any stored table",
    )
    show.add_argument(
        "--rows",
        type=int,
        default=10,
        help="how many rows to show (default: %(default)s)",
    )
    add_command("validate", _validate, common)
    add_command("audit", _audit, common)
    add_command("superseded", _list_superseded, common)
    add_command("jobs", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument(
        "job",
        choices=find_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run.add_argument("--data", default="", help="the folder of the input tables")
    run.add_argument("--output", help="a new folder for the whole result as Parquet")
    run.add_argument(
        "--store",
        help="the warehouse that a check or report reads, or where a job keeps its tables",
    )
    run.add_argument(
        "--prefix", default="", help="put before the namespaces of those tables"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def _refresh(options: argparse.Namespace) -> None:
    """Load newly landed files and bring every table up to date."""
    warehouse = _open(
        options,
        CleaningRules(cross_period_dates=True) if options.cross_period_dates else None,
    )
    warehouse.run(options.landing, options.countries, options.max_files_per_batch)
    warehouse.row_counts().show(truncate=False)


def _retract(options: argparse.Namespace) -> None:
    """Take a wrongly loaded file out of silver and gold. Later copies of its results take their place."""
    warehouse = _open(options)
    bronze_df = warehouse.read("raw_results")
    if bronze_df.where(bronze_df.source_file == options.source_file).isEmpty():
        raise SystemExit(f"No loaded row comes from {options.source_file!r}")
    warehouse.retract(options.source_file)
    warehouse.row_counts().show(truncate=False)


def _change_rules(options: argparse.Namespace) -> None:
    """Clean all history again by changed rules, which later loads then follow too."""
    warehouse = _open(options)
    overrides = {
        name: getattr(options, name)
        for name in ("cross_period_dates", "standard_hosts", "earliest_year")
    }
    warehouse.change_rules(
        replace(
            warehouse.rules, **{k: v for k, v in overrides.items() if v is not None}
        )
    )
    warehouse.row_counts().show(truncate=False)


def _show(options: argparse.Namespace) -> None:
    """Show the first rows of a stored table, the same ones every time."""
    preview(_open(options).read(options.table), options.rows).show(
        options.rows, truncate=40
    )


def _audit(options: argparse.Namespace) -> int:
    """Compare every table, row by row, with what its stored inputs give. Exits with 1 if any differs."""
    report_df = materialize(audit_tables(_open(options)))
    report_df.orderBy("table_name").show(truncate=False)
    return int(not report_df.where("missing_rows + surplus_rows > 0").isEmpty())


def _validate(options: argparse.Namespace) -> int:
    """Check the stored tables. Exits with 1 if a key repeats or is missing, or the layers disagree."""
    report_df = materialize(_open(options).validate())
    report_df.orderBy("check_name", "subject").show(truncate=False)
    violations = find_invariant_violations(report_df)
    for violation in violations:
        print(violation, file=sys.stderr)
    return int(bool(violations))


def _list_superseded(options: argparse.Namespace) -> None:
    """List the folders of replaced content, for a retention job to delete."""
    for path in _open(options).superseded():
        print(path)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs with their parameters."""
    for name, job in sorted(find_jobs().items()):
        defaults = "".join(
            f" {parameter}={value}"
            for parameter, value in _get_job_parameters(job).items()
        )
        print(f"{name}{defaults}\n    {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder, and store its result or show the first rows."""
    job = find_jobs()[options.job]
    job_kwargs = _get_job_parameters(job)
    for name, _, text in (setting.partition("=") for setting in options.set):
        try:
            job_kwargs[name] = type(job_kwargs[name])(text)
        except (KeyError, ValueError):
            raise SystemExit(
                f"Cannot set {name} to {text!r}; {options.job} takes {_get_job_parameters(job)}"
            ) from None
    if not (options.data or options.store or job_kwargs.get("folder")):
        raise SystemExit("Name the input with --data, or a warehouse with --store")
    if options.store:
        if "store" not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.job} keeps no tables")
        job_kwargs["store"] = Store(build_session(), options.store, options.prefix)
    result_df = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _open(options: argparse.Namespace, rules: CleaningRules | None = None) -> Warehouse:
    return Warehouse(
        Store(build_session(), options.warehouse, options.prefix), options.host, rules
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, str | int]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, str | int)
    }
