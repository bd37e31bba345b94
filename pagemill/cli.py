"""Run any job from the command line: ``pagemill JOB DATA_DIR [options]``.

Each job's options are generated from its keyword arguments, and its help text from its docstring.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from pagemill import plans, streaming
from pagemill.session import build_session

Job = Callable[..., DataFrame]


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def pair(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument."""
    key, value = text.split("=", 1)
    return key, value


# Parameter type -> (converter, metavar). Parameters of unsupported types get no CLI option.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    Fraction: (Fraction, "X"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    timedelta: (seconds, "SECONDS"),
}


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def all_jobs() -> dict[str, Job]:
    """Discover all public ``(spark, data_dir)`` functions in the batch and streaming packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_job = inspect.getfullargspec(function).args == ["spark", "data_dir"]
                if is_job and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to :func:`all_jobs`."""
    parser = argparse.ArgumentParser(
        prog="pagemill", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or all_jobs().values():
        name, doc = job.__name__, inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output", help="a new folder for the result; else a few rows print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_hint = parameter.annotation
    default = parameter.default
    if isinstance(type_hint, types.UnionType):
        type_hint = typing.get_args(type_hint)[0]
    kwargs = {
        "default": default,
        "help": None if default is None else "default: %(default)s",
    }
    if typing.get_origin(type_hint) is Sequence:
        type_hint, kwargs["nargs"] = typing.get_args(type_hint)[0], "+"
    if type_hint is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    elif type_hint == Mapping[str, str]:
        kwargs |= {
            "type": pair,
            "nargs": "+",
            "action": _StoreMapping,
            "metavar": "KEY=VALUE",
        }
    elif type_hint in _OPTION_TYPES:
        kwargs["type"], kwargs["metavar"] = _OPTION_TYPES[type_hint]
    else:
        return
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> None:
    """Parse the command line and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log = logging.getLogger("pagemill")
    log.setLevel(logging.INFO)
    if options.get("warehouse", "") is None:
        log.warning(
            "Trial run: without --warehouse, the tables that this job writes are not kept."
        )
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
