"""Run any job: ``python -m tabwarden JOB --data-dir FOLDER [options]``.

Options are generated from a job's parameters, and help text from its docstring. The exit code is 0
on success, 1 if the job ran but its quality gate failed, and 2 for invalid arguments or input.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tabwarden.models.suite import Suite
from tabwarden.plans import (
    cleaning,
    evaluation,
    experiments,
    features,
    history,
    ingest,
    monitoring,
    profiling,
    serving,
    streams,
    training,
)
from tabwarden.runtime import build_session
from tabwarden.sources.published import publish
from tabwarden.spec import DatasetSpec

logger = logging.getLogger("tabwarden")

Job = Callable[..., DataFrame]

SUCCESS, GATE_FAILED, REFUSED = 0, 1, 2

JOB_MODULES = (
    ingest,
    profiling,
    cleaning,
    features,
    training,
    experiments,
    serving,
    evaluation,
    monitoring,
    history,
    streams,
)

# Failure predicate for each quality gate job. The gate fails if any result row matches.
GATE_FAILURE_CONDITIONS: Mapping[Job, str] = {
    ingest.accept_dataset: "NOT accepted",
    experiments.run_ci_gate: "NOT passed",
    monitoring.monitor_live_drift: "exit_code != 0",
    monitoring.monitor_holdout_drift: "exit_code != 0",
    monitoring.drift_report_auto_method: "exit_code != 0",
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Map command names to public ``(spark, data_dir)`` functions that return a DataFrame."""
    return {
        name.replace("_", "-"): member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and typing.get_type_hints(member)["return"] is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the job named on the command line and return the exit code."""
    options = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    job, result_path, rows_to_show = (
        options.pop(name) for name in ("job", "result_path", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(f"tabwarden {job.__name__}")
    try:
        result_df = job(spark, **options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        logger.error("%s", error)
        return REFUSED
    if job in GATE_FAILURE_CONDITIONS:
        result_df.cache()
    if result_path:
        result_df = publish(result_df, result_path)
    result_df.show(rows_to_show, truncate=60)
    failed = (
        job in GATE_FAILURE_CONDITIONS
        and not result_df.filter(GATE_FAILURE_CONDITIONS[job]).isEmpty()
    )
    return GATE_FAILED if failed else SUCCESS


def read_settings(path: str) -> dict[str, Any]:
    """Load settings from a local JSON or YAML file. YAML requires PyYAML."""
    try:
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix not in (".yaml", ".yml"):
            return json.loads(text)
        import yaml
    except (OSError, ImportError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error
    return yaml.safe_load(text)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_get_argparse_kwargs(type_hints[parameter.name], parameter.default),
            )
        subparser.add_argument(
            "--result-path", help="also publish the result here, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="result rows to print"
        )
    return parser


def _get_argparse_kwargs(annotation: Any, default: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a parameter's type and default."""
    if isinstance(annotation, UnionType):
        (annotation,) = (
            arg for arg in typing.get_args(annotation) if arg is not NoneType
        )
    if annotation in (DatasetSpec, Suite):
        return {
            "type": lambda path: annotation.from_settings(read_settings(path)),
            "metavar": "FILE",
            "help": "a JSON or YAML file to use instead of the built-in staff settings",
        }
    help_kwargs = {} if default is None else {"help": f"default: {json.dumps(default)}"}
    if annotation is bool:
        return {"action": "store_true"}
    if typing.get_origin(annotation) is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+", **help_kwargs}
    if typing.get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON", **help_kwargs}
    return {"type": annotation, **help_kwargs}
