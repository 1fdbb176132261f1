"""Run any query or job from the command line: `python -m vitalrisk JOB INPUT_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from vitalrisk.plans import (
    end_to_end,
    experiments,
    holdout,
    ingestion,
    preparation,
    profiles,
    releases,
    rollout,
    runs,
    serving,
)
from vitalrisk.runtime import build_session
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import new_version, write_table
from vitalrisk.streaming import monitors, records, requests

JOB_MODULES = (
    *(
        end_to_end,
        profiles,
        preparation,
        experiments,
        releases,
        serving,
        holdout,
        runs,
        ingestion,
    ),
    *(rollout, requests, monitors, records),
)
SETTINGS_OPTIONS = ("max_epochs", "learning_rate", "batch_size", "block_rows", "seed")
MAX_DISPLAY_ROWS = 40


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that accept `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from its signature."""
    parser = argparse.ArgumentParser(prog="vitalrisk", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        params = inspect.signature(job).parameters
        writes_output = "output_dir" in params
        subparser.add_argument(
            "--output-dir", required=writes_output, help="the folder to write to"
        )
        for param in params.values():
            if param.name == "input_dir":
                subparser.add_argument(
                    "input_dir", help="the folder of NAME.parquet tables"
                )
            elif param.name == "settings":
                for option in SETTINGS_OPTIONS:
                    _add_option(subparser, option, getattr(param.default, option))
            elif param.name not in ("spark", "output_dir"):
                _add_option(subparser, param.name, param.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    is_multi_value = isinstance(default, tuple)
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=(
            str if default is None else type(default[0] if is_multi_value else default)
        ),
        nargs="+" if is_multi_value else None,
        default=default,
        help="default: %(default)s",
    )


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    If `--output-dir` is set and the job writes no output itself, save the DataFrame as `result`.
    """
    job, cli_args = options.job, vars(options)
    params = inspect.signature(job).parameters
    job_kwargs = {name: cli_args[name] for name in params if name in cli_args}
    if "settings" in params:
        overrides = {option: cli_args[option] for option in SETTINGS_OPTIONS}
        job_kwargs["settings"] = replace(params["settings"].default, **overrides)
    result_df = job(spark, **job_kwargs)
    if options.output_dir and "output_dir" not in params:
        with new_version(Folder(spark, options.output_dir)) as version_dir:
            result_df = write_table(result_df, version_dir / "result")
    return result_df


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vitalrisk").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, options).show(MAX_DISPLAY_ROWS, truncate=60)
