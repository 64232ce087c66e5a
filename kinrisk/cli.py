"""Run a batch job on a folder of claims tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from kinrisk import plans
from kinrisk.config import DEFAULT_STUDY_CONFIG, StudyConfig
from kinrisk.session import build_session
from kinrisk.sources.catalog import Catalog
from kinrisk.sources.tables import InputError

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Discover the public :mod:`kinrisk.plans` functions that require only a session and folder."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    available_jobs = jobs()
    parser = _build_parser(available_jobs)
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    config = _config(args)
    job_params = inspect.signature(job).parameters
    if config != DEFAULT_STUDY_CONFIG and "config" not in job_params:
        parser.error(f"{args.job} does not depend on the study settings")
    settable_params = job_params.keys() - {"spark", "folder", "output", "config"}
    if dict(args.set).keys() - settable_params:
        parser.error(
            f"the parameters of {args.job} are: {', '.join(sorted(settable_params)) or 'none'}"
        )
    job = partial(job, **dict(args.set))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kinrisk").setLevel(logging.INFO)
    spark = build_session()
    store = args.store or args.output
    catalog = Catalog(args.folder, store, dict(args.loaded), args.fills)
    try:
        common_kwargs = {"config": config, "output": args.output}
        result = job(
            spark,
            catalog,
            **{k: v for k, v in common_kwargs.items() if k in job_params},
        )
    except InputError as error:
        parser.exit(1, f"{error}\n")
    # Jobs that accept an output folder write their own results.
    if args.output is None or "output" in job_params:
        result.show(truncate=False)
    else:
        result.write.parquet(f"{args.output}/{args.job}")


def _is_job(function: Job) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not function.__name__.startswith("_") and required == ["spark", "folder"]


def _build_parser(available_jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(available_jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="kinrisk",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=available_jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("folder", help="the folder of the input tables")
    parser.add_argument(
        "--output", help="the folder to write to; else the first rows are shown"
    )
    parser.add_argument(
        "--store", help="the output of earlier jobs to build on; default: --output"
    )
    parser.add_argument(
        "--fills", help="a fill store to read in place of the opioid claims"
    )
    parser.add_argument(
        "--loaded",
        type=_parameter,
        action="append",
        default=[],
        metavar="TABLE=FOLDER",
        help="read an input table from where its databases were loaded",
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job itself, as JSON or plain text, such as gap_days=45",
    )
    settings = parser.add_argument_group("study settings", "See kinrisk.StudyConfig.")
    settings.add_argument(
        "--corrected", action="store_true", help="start from the corrected rules"
    )
    for field in fields(StudyConfig):
        option = "--" + field.name.replace("_", "-")
        help_text = f"default: {field.default}"
        if isinstance(field.default, bool):
            settings.add_argument(
                option, action=argparse.BooleanOptionalAction, help=help_text
            )
        else:
            settings.add_argument(
                option, type=type(field.default), metavar="VALUE", help=help_text
            )
    return parser


def _parameter(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _config(args: argparse.Namespace) -> StudyConfig:
    overrides = {field.name: getattr(args, field.name) for field in fields(StudyConfig)}
    base = DEFAULT_STUDY_CONFIG.corrected() if args.corrected else DEFAULT_STUDY_CONFIG
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )
