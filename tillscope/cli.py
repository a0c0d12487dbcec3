"""Command-line interface. Each subcommand calls a job's entry point and derives its arguments from that signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from tillscope.jobs import (
    Reports,
    audience,
    batch,
    chart_data,
    entity_store,
    export,
    intake,
    lifetime_value,
    modelling,
    purchase_summary,
    refresh,
    retention,
    serving_tables,
    sql_analytics,
)
from tillscope.queries import index
from tillscope.session import build_session
from tillscope.streaming import launch

Commands = Mapping[str, Callable[..., Reports]]

COMMANDS: Commands = {
    "export": export.run,
    "batch": batch.run,
    "sql": sql_analytics.run,
    "lifetime-value": lifetime_value.run,
    "charts": chart_data.run,
    "load-store": entity_store.run_load,
    "store-reports": entity_store.run_reports,
    "find": entity_store.run_search,
    "load-serving": serving_tables.run_load,
    "look-up": serving_tables.run_lookups,
    "refresh": refresh.run,
    "audit-files": intake.run_file_audit,
    "validate-orders": intake.run_order_validation,
    "merge-profiles": intake.run_profile_merge,
    "purchase-summary": purchase_summary.run,
    "audience": audience.run,
    "superseded": retention.run,
    "stream": launch.run,
    "model": modelling.run,
    "query": index.run,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser(
    program: str, description: str, jobs: Commands, has_list: bool
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    if has_list:
        subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            else:
                help_text = f"default: {default}" if default else None
                subparser.add_argument(
                    option, type=type(default), default=default, help=help_text
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print of each report; 0 prints none",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the tillscope CLI."""
    run_command("tillscope", "Analytics for an online shop, on Spark.", COMMANDS, argv)


def run_command(
    program: str, description: str, jobs: Commands, argv: Sequence[str] | None = None
) -> None:
    """Parse the arguments, run the selected job and print the first rows of each report."""
    parser = _build_parser(program, description, jobs, has_list="query" in jobs)
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name:30} {_get_docstring_summary(query)}"
                for name, query in index.QUERIES.items()
            )
        )
        return
    num_rows = arguments.pop("show")
    try:
        reports = jobs[command](build_session(f"{program} {command}"), **arguments)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{program} {command}: {error}\n")
    if num_rows:
        for name, report in reports.items():
            print(name)
            report.show(num_rows, truncate=0 if len(report.columns) == 1 else 60)
