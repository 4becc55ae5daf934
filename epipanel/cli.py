"""Command-line interface with one subcommand per job and options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epipanel.catalog import get_all_queries
from epipanel.errors import EpipanelError
from epipanel.functions.csv_text import DEFAULT_PARSE_OPTIONS, ParseOptions
from epipanel.maintenance import jobs as maintenance
from epipanel.plans import exports, jobs, staged_run
from epipanel.session import build_session
from epipanel.sources.inputs import open_rows
from epipanel.sources.releases import publish_release
from epipanel.sources.store import StoredTable
from epipanel.streaming import jobs as streaming
from epipanel.warehouse import loader


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame | StoredTable:
    """Run a named query on a folder of Parquet tables, and show or publish its result."""
    query = get_all_queries().get(name)
    if query is None:
        raise EpipanelError(
            f"there is no query {name!r}; the command 'list' shows all of them"
        )
    result_df = query(spark, data)
    return (
        StoredTable(spark, output).replace(result_df, file_format)
        if output
        else result_df
    )


def list_folders(
    spark: SparkSession, output: str, superseded: bool = False
) -> list[str]:
    """List an output table's current or superseded data folders."""
    table = StoredTable(spark, output)
    return table.superseded_folders() if superseded else table.folders()


def release_output(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Publish any table, such as another job's output, as plain CSV files at a stable path."""
    return publish_release(open_rows(spark, source, position=None), output)


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "folders": list_folders,
    "one-shot": jobs.build_one_shot_table,
    "release-one-shot": jobs.release_one_shot_table,
    "release": release_output,
    "corrected-table": jobs.build_corrected_table,
    "run-stages": staged_run.run_stages,
    "clean": jobs.clean_vaccinations,
    "enrich": jobs.enrich_vaccinations,
    "combine-cases": jobs.combine_case_files,
    "staged-table": jobs.build_staged_table,
    "load-deliveries": jobs.load_deliveries,
    "load-cells": jobs.load_cells,
    "clean-deliveries": jobs.clean_deliveries,
    "export": exports.export_reports,
    "export-sorted": exports.export_sorted_panel,
    "export-matrix": exports.export_case_matrix,
    "star-schema": loader.publish_star_schema,
    "flat-table": loader.publish_flat_table,
    "merge-corrections": maintenance.merge_corrections,
    "refresh-series": maintenance.refresh_series,
    "load-cases": maintenance.load_cases,
    "watch-deliveries": streaming.watch_deliveries,
    "watch-corrections": streaming.watch_corrections,
    "watch-forward-fill": streaming.watch_forward_fill,
    "watch-milestones": streaming.watch_milestones,
    "watch-weekly-cases": streaming.watch_weekly_cases,
    "watch-outcomes": streaming.watch_outcomes,
    "watch-delays": streaming.watch_delays,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32} {_get_docstring_summary(query)}")
        return 0
    if parse_kwargs := {
        name: options.pop(name)
        for name in vars(DEFAULT_PARSE_OPTIONS)
        if name in options
    }:
        options["conventions"] = ParseOptions(**parse_kwargs)
    try:
        _print_result(
            COMMANDS[command](
                SparkSession.getActiveSession() or build_session(), **options
            )
        )
    except EpipanelError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epipanel", description="Vaccination and case data jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in COMMANDS.items():
        summary = _get_docstring_summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            for option, kwargs in _build_argument_specs(parameter).items():
                subparser.add_argument("--" + option.replace("_", "-"), **kwargs)
    return parser


def _build_argument_specs(parameter: inspect.Parameter) -> dict[str, dict]:
    if parameter.default is not DEFAULT_PARSE_OPTIONS:
        return {parameter.name: _build_argument_kwargs(parameter)}
    multi_value_kwargs = {"nargs": "+", "help": "default: %(default)s"}
    return {
        name: {**multi_value_kwargs, "default": values}
        for name, values in vars(DEFAULT_PARSE_OPTIONS).items()
    }


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    if parameter.default is False:
        return {"action": "store_true"}
    arg_type = str if parameter.default is None else type(parameter.default)
    return {
        "default": parameter.default,
        "type": arg_type,
        "help": "default: %(default)s",
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _print_result(result: DataFrame | StoredTable | dict | list[str]) -> None:
    if isinstance(result, dict):
        result = staged_run.describe_run(result)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
        return
    for folder in result.folders() if isinstance(result, StoredTable) else result:
        print(folder)
