"""Run a job: ``python -m pacewright JOB DATA_DIR [options]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from pacewright.plans.registry import Job, get_all_jobs
from pacewright.session import create_local_session
from pacewright.sources.tables import INPUTS, TableLocations
from pacewright.sources.warehouse import Named

_WAREHOUSE = "warehouse:"

_OPTIONS = {
    # Required so that a scheduler omitting the tick cannot silently overwrite the default tick.
    "tick": {
        "required": True,
        "help": "yyyyMMddHHmmss on the source clock, on a quarter hour",
    },
    "last_tick": {
        "required": True,
        "help": "the last tick to run, which may be the first",
    },
    "model_tick": {
        "required": True,
        "help": "the tick of the click models' catalog version",
    },
    "state_dir": {
        "help": "folder that keeps the job's tables between runs; default: a new one"
    },
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(prog="pacewright")
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    for name, job_fn in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help=f"folder of the inputs, or {_WAREHOUSE}DATABASE"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, print rows"
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            metavar=("NAME", "PLACE"),
            help=f"a table that lies elsewhere: a path, or {_WAREHOUSE}DATABASE.TABLE",
        )
        subparser.add_argument("--local", metavar="CORES", help="run on this machine")
        for option, default in (job_fn.__kwdefaults__ or {}).items():
            fallback = {
                "type": type(default),
                "default": default,
                "help": "default: %(default)s",
            }
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS.get(option, fallback)
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    inputs: Sequence[str] = INPUTS,
) -> None:
    jobs = jobs or get_all_jobs()
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    cores = options.pop("local")
    table_overrides = dict(options.pop("table") or ())
    if unknown_tables := sorted(table_overrides.keys() - inputs):
        parser.error(f"no input table is called {', '.join(unknown_tables)}")
    spark = (
        create_local_session(cores)
        if cores
        else SparkSession.builder.appName(name).getOrCreate()
    )
    try:
        locations = {
            table: _parse_location(location)
            for table, location in table_overrides.items()
        }
        result_df = jobs[name](
            spark,
            TableLocations(_parse_location(options.pop("data_dir")), locations),
            **options,
        )
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{name}: {error}\n")
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _parse_location(location: str) -> str | Named:
    return (
        Named(location.removeprefix(_WAREHOUSE))
        if location.startswith(_WAREHOUSE)
        else location
    )
