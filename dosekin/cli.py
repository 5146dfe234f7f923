"""Command-line interface for running jobs. Options are derived from each job's function signature."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dosekin.errors import JobError
from dosekin.plans.catalog import jobs as catalog
from dosekin.plans.directory import jobs as directory
from dosekin.plans.inference import jobs as inference
from dosekin.plans.pricing import jobs as pricing
from dosekin.plans.releases import jobs as releases
from dosekin.plans.review import jobs as review
from dosekin.plans.supply import jobs as supply
from dosekin.plans.terminology import jobs as terminology
from dosekin.session import create_session
from dosekin.sources.outputs import write_table
from dosekin.sources.tables import OTHER_TABLES, Source
from dosekin.streaming import alerts, ledger, listings, prices

STREAM_MODULES = (listings, alerts, prices, ledger)
JOB_MODULES = (
    catalog,
    directory,
    terminology,
    review,
    releases,
    supply,
    pricing,
    inference,
    *STREAM_MODULES,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

OPTION_TYPES = {int: int, float: float, datetime.date: datetime.date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dosekin").setLevel(options.pop("log_level").upper())
    checkpoint_dir = options.pop("checkpoint_dir")
    spark_conf = {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else {}
    if "source" in options:
        options["source"] = parse_source(options["source"])
    try:
        result_df = JOBS[job_name](create_session(master, spark_conf), **options)
        if save_path:
            result_df = write_table(result_df, save_path)
    except JobError as error:
        print(f"dosekin: {error}", file=sys.stderr)
        return 1
    if num_rows:
        result_df.show(num_rows, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common.add_argument(
        "--checkpoint-dir",
        help="shared folder for intermediate tables; by default Spark's setting",
    )
    common.add_argument(
        "--save", metavar="LOCATION", help="also write the result as a Parquet table"
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=10,
        help="rows of the result to print",
    )
    common.add_argument(
        "--log-level", choices=["debug", "info", "warning", "error"], default="info"
    )

    parser = argparse.ArgumentParser(
        prog="dosekin", description="Medication master data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[common]
        )
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter)
            )
    return parser


def parse_source(entries: Sequence[str]) -> Source:
    """Parse ``TABLE=LOCATION`` entries. A bare path is the default directory for all other tables."""
    source = {}
    for entry in entries:
        table, _, location = entry.partition("=")
        if location and table.isidentifier():
            source[table] = location
        else:
            source[OTHER_TABLES] = entry
    return source


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in entry for entry in values):
            parser.error(f"{option_string} takes {self.metavar} entries")
        setattr(namespace, self.dest, dict(entry.split("=", 1) for entry in values))


class _AppendCatalog(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        try:
            location, date_str, *column_entries = values
            column_mapping = dict(entry.split("=", 1) for entry in column_entries)
            archived_catalog = releases.ArchivedCatalog(
                location, datetime.date.fromisoformat(date_str), column_mapping
            )
        except ValueError:
            parser.error(f"{option_string} takes {self.help}")
        setattr(
            namespace,
            self.dest,
            [*(getattr(namespace, self.dest) or ()), archived_catalog],
        )


def _option_settings(parameter: inspect.Parameter) -> dict:
    if parameter.name == "source":
        return {
            "nargs": "+",
            "required": True,
            "help": "a folder of tables and/or TABLE=LOCATION entries",
        }
    if parameter.name == "output":
        # Required because jobs otherwise write to the workspace, which is deleted on exit.
        return {"required": True, "help": "where the job publishes or keeps its tables"}
    if parameter.annotation == releases.ColumnMapping:
        return {"nargs": "+", "metavar": "COLUMN=HEADING", "action": _StoreMapping}
    if parameter.annotation == Sequence[releases.ArchivedCatalog]:
        usage = (
            "LOCATION DATE [COLUMN=HEADING ...]; give the option once for each catalog"
        )
        return {"nargs": "+", "required": True, "help": usage, "action": _AppendCatalog}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    value_type = OPTION_TYPES.get(parameter.annotation, str)
    if parameter.default is parameter.empty:
        return {"type": value_type, "required": True}
    return {
        "type": value_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
