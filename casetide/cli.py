"""Command-line interface: ``python -m casetide <job> --data-dir ... [--output-dir ...] [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from casetide import plans, schemas, streaming
from casetide.plans.forest import score_with_latest_forest
from casetide.session import build_session
from casetide.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    list[str]: {"nargs": "+"},
}
_OPTION_HELP = {
    "data_dir": "folder of the delivered <table>.parquet files; never written",
    "output_dir": "folder for written tables (default: a new one under spark.checkpoint.dir)",
    "job_id": "only this download job (default: all)",
    "diseases": "only these disease codes (default: all)",
    "disease": "only this disease code (default: all)",
    "region": "only this region (default: all)",
    "report_dir": "read <job_id>/<report>.txt files from this folder instead of report_files",
    "model_dir": "a folder of tuning results and models, kept as files",
    "state_list": "read this pipe-delimited file instead of state_lines",
    "from_training_sets": "read the exported CSV files instead of staging",
    "files_per_batch": "the most files in one micro-batch (default: all that have arrived)",
    "lateness": "drop events this far behind the latest, as in '14 days' (default: drop none)",
    "merge_after": "merge a table's newest writes once this many are of like size",
    "deadline": "the seconds for which one statement may run",
    "sql": "a Spark SQL statement",
    "rows": "Parquet rows with region_name, total_this_year, total_last_year and population",
    "table": "the table's name",
}


def query(
    spark: SparkSession, data_dir: str, sql: str, output_dir: str | None = None
) -> DataFrame:
    """Run an ad hoc SQL query against the input tables, output tables and their views."""
    return Warehouse(spark, data_dir, output_dir).sql(sql)


def attach(
    spark: SparkSession, data_dir: str, output_dir: str, database: str = "default"
) -> DataFrame:
    """Register the public tables and views in the session catalog, such as a shared metastore."""
    Warehouse(spark, data_dir, output_dir).attach(database=database)
    return spark.sql("SHOW VIEWS IN IDENTIFIER(:database)", {"database": database})


def unneeded_folders(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """List the folders of a table's superseded writes, without rewriting or removing anything."""
    stored_table = Warehouse(spark, output_dir, output_dir).existing(
        schemas.TABLES[table]
    )
    return spark.createDataFrame(
        zip(stored_table.unneeded_folders()), "unneeded_folder string"
    )


def compact(
    spark: SparkSession, data_dir: str, output_dir: str, table: str
) -> DataFrame:
    """Compact a table into a single write and list the folders that can then be removed."""
    stale_folders = (
        Warehouse(spark, data_dir, output_dir).table(schemas.TABLES[table]).compact()
    )
    return spark.createDataFrame(
        [(folder,) for folder in stale_folders], "unneeded_folder string"
    )


def score_rows(spark: SparkSession, output_dir: str, rows: str) -> DataFrame:
    """Predict counts for new rows with the latest saved forest model, without retraining."""
    warehouse = Warehouse(spark, output_dir, output_dir)
    return score_with_latest_forest(warehouse, spark.read.parquet(rows))


_TOOLS = (query, attach, unneeded_folders, compact, score_rows)
_COMMANDS = JOBS | {tool.__name__: tool for tool in _TOOLS}


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        arg_type = (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        if arg_type in _ARGPARSE_KWARGS_BY_TYPE:
            parser.add_argument(
                "--" + name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_OPTION_HELP.get(name, "default: %(default)s"),
                **_ARGPARSE_KWARGS_BY_TYPE[arg_type],
            )


def build_parser(
    jobs: Mapping[str, Job] = _COMMANDS, program: str = "casetide"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-to", help="new folder for the whole result, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = _COMMANDS,
    program: str = "casetide",
) -> None:
    """Parse the arguments, run the selected job, then show or save its result."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    n_rows_to_show = options.pop("show")
    save_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casetide").setLevel(logging.INFO)

    spark = build_session()
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=False)
