"""Run any job or report from the command line: ``python -m downrange JOB INPUT_DIR [options]``.

Each job's options and help text are generated from its function's signature and docstring.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence

from downrange.plans.ingest import (
    csv_deliveries,
    json_dumps,
    response_quality,
    responses,
)
from downrange.plans.launches import cores, exports, payloads, quality, table
from downrange.plans.models import deliveries as model_deliveries
from downrange.plans.models import (
    feature_matrix,
    fitting,
    preparation,
    scoring,
    similarity,
    tuning,
)
from downrange.plans.pages import layout, records, recovery, revisions
from downrange.plans.sites import deliveries as site_deliveries
from downrange.plans.sites import maps, positions, surroundings
from downrange.runtime import build_session
from downrange.sources.outputs import StoredTable
from downrange.streaming import launches, models, pages, sites

_JOB_MODULES = (
    *(table, quality, cores, payloads, exports),
    *(responses, response_quality, csv_deliveries, json_dumps),
    *(layout, records, revisions, recovery),
    *(positions, maps, surroundings, site_deliveries),
    *(
        feature_matrix,
        preparation,
        fitting,
        similarity,
        tuning,
        scoring,
        model_deliveries,
    ),
    *(launches, sites, pages, models),
)

# Option parsers by parameter type. All other types are parsed as JSON.
_CONVERTERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def discover_jobs(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> dict[str, Callable]:
    """Return all jobs by name: public functions whose first parameters are (spark, input_dir)."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser(
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="downrange", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("%", "%%")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument("input_dir", help="the folder of the input tables")
        _add_job_options(command, job)
        command.add_argument(
            "--save-result", metavar="DIR", help="store the result as a table"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _JOB_MODULES,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job, result_dir, show_rows = (
        options.pop(name) for name in ("job", "save_result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("downrange").setLevel(logging.INFO)

    spark = build_session(f"downrange {job.__name__}")
    result = job(spark, **options)
    if result_dir:
        result = StoredTable(spark, result_dir).replace(result)
    if show_rows:
        result.show(show_rows)


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        param_type = hints[name]
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            command.add_argument(flag, action="store_true")
        else:
            convert = _CONVERTERS.get(param_type, json.loads)
            default = parameter.default
            command.add_argument(
                flag, type=convert, default=default, help="default: %(default)s"
            )
