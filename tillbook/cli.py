"""Command-line interface with one subcommand per job. Options map to the job's keyword args."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, posexplode_outer

from tillbook import jobs, schemas
from tillbook.books.folding import fold_tables
from tillbook.books.snapshot import MissingTableError
from tillbook.books.store import Books
from tillbook.functions.calendar import (
    RECURRENCES,
    recurrence_from_name,
    occurrence_dates,
)
from tillbook.functions.times import timestamp_literal
from tillbook.loaders.catalog import add_vendors, apply_catalog_lines
from tillbook.loaders.costs import apply_cost_lines
from tillbook.loaders.expenses import apply_expense_lines, get_line_outcomes
from tillbook.loaders.opening import create_empty_books
from tillbook.operators.merge import Stamp, utc_now
from tillbook.session import build_session
from tillbook.sources.settlement_xml import read_settlement_xml
from tillbook.sources.tables import (
    FORMAT_OPTIONS,
    BooksWithInputs,
    TableSource,
    TableFolder,
    open_tables,
)
from tillbook.sources.uploads import (
    CATALOG_KIND,
    COST_KIND,
    EXPENSE_KIND,
    read_upload_files,
)
from tillbook.sources.windows import DURATIONS

Subparsers = argparse._SubParsersAction

MAX_DISPLAY_ROWS = 50

FILE_LOADERS = {
    CATALOG_KIND: apply_catalog_lines,
    COST_KIND: apply_cost_lines,
    EXPENSE_KIND: apply_expense_lines,
}

TABLES = {table.name: table for table in schemas.ALL_TABLES}


def _job_options(now: datetime) -> dict[str, dict]:
    """Return the argparse settings for each job keyword argument."""
    time_option = {"type": datetime.fromisoformat, "metavar": "TIME"}
    date_option = {"metavar": "YYYY-MM-DD"}
    return {
        "books": {"metavar": "FOLDER", "help": "the books to write to"},
        "now": {
            **time_option,
            "default": now,
            "help": "the UTC time to take for the present",
        },
        "year": {"type": int, "default": now.year},
        "month": {"type": int, "default": now.month},
        "sku": {"required": True},
        "bounds": {
            "choices": ("strict", "closed"),
            "help": "how a cost row's dates are read",
        },
        "count": {"type": int, "help": "the number of days to list"},
        "cover_days": {"type": int, "help": "the days that stock should last"},
        "zone": {"help": "the seller's time zone"},
        "start": {**date_option, "help": "the first day of the window"},
        "end": {**date_option, "help": "the day after the window"},
        "duration": {
            "choices": DURATIONS,
            "help": "the window's length, with --start or --end",
        },
        "since": {**date_option, "help": "ignore earlier polls"},
        "requests": {
            "nargs": 2,
            "action": "append",
            "required": True,
            "metavar": ("START", "DURATION"),
        },
        "reload": {
            "nargs": "+",
            "metavar": "GROUP_ID",
            "help": "load only these groups",
        },
        "group_ids": {
            "nargs": "+",
            "metavar": "GROUP_ID",
            "help": "default: all closed groups",
        },
        "force": {
            "action": argparse.BooleanOptionalAction,
            "help": "never skip a group",
        },
        "strict": {
            "action": "store_true",
            "help": "load nothing if a group is quarantined",
        },
        "statuses": {"nargs": "+", "metavar": "STATUS"},
        "channels": {"nargs": "+", "metavar": "CHANNEL"},
        "every": {
            "metavar": "INTERVAL",
            "help": "keep running, with a trigger like '1 minute'",
        },
        "forever": {
            "action": "store_true",
            "help": "keep running at the usual cadence",
        },
        "files_per_batch": {"type": int},
        "gap_seconds": {
            "type": float,
            "help": "the silence after which a pull is complete",
        },
        "input_ends": {
            "action": argparse.BooleanOptionalAction,
            "help": "publish all held pulls once the waiting files are read",
        },
        "grace_hours": {"type": int, "help": "how long after its end a day is closed"},
        "horizon_days": {"type": int, "help": "how far ahead due dates are listed"},
        "max_distance": {
            "type": int,
            "help": "the edits by which near names may differ",
        },
        "cutoff": {
            **time_option,
            "required": True,
            "help": "learn only from what lies before",
        },
        "maturity_days": {
            "type": int,
            "help": "learn only from sales at least this old",
        },
        "max_types": {"type": int, "help": "learn only the commonest expense types"},
        "sources": {"nargs": "+", "metavar": "NAME", "help": "the valid sales sources"},
        "until": {
            **time_option,
            "default": now,
            "help": "score the sales before this time",
        },
    }


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    if getattr(args, "inputs", None):
        inputs = TableFolder(spark, args.inputs, args.format or "parquet")
        return BooksWithInputs(open_tables(spark, args.folder), inputs)
    return TableFolder(spark, args.folder, args.format) if args.format else args.folder


def _run_job(job: Callable, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    kwarg_names = inspect.getfullargspec(job).kwonlyargs
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in kwarg_names
    }
    return job(spark, _resolve_source(spark, args), **job_kwargs)


def _create_books(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create empty books."""
    create_empty_books(spark, args.books)


def _add_vendor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a vendor so that catalog files can reference it."""
    vendor_df = spark.range(1).select(
        lit(args.name).alias("vendor_name"),
        lit(args.description).alias("vendor_description"),
    )
    update_fn = partial(add_vendors, vendors=vendor_df)
    Books(spark, args.books).update("add_vendor", update_fn, args.stamp)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load catalog, cost or expense text files, and show each file's line counts."""
    lines_df = read_upload_files(spark, args.files, args.kind)
    update_fn = partial(FILE_LOADERS[args.kind], lines=lines_df)
    update = Books(spark, args.books).update(
        f"load_{args.kind}_files", update_fn, args.stamp
    )
    before_df, after_df = update.versions_of(schemas.APPLIED_UPLOADS)
    return after_df.exceptAll(before_df)


def _add_expense(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a one-off or recurring expense, and show whether each entry was accepted."""
    entries_df = spark.range(1)
    time_col = lit(args.time)
    if args.frequency:
        first_day, separator, time_of_day = args.time.partition(" ")
        last_day = lit(args.through or args.stamp.time.date())
        dates = occurrence_dates(
            lit(first_day).try_cast("date"),
            recurrence_from_name(args.frequency),
            last_day,
        )
        entries_df = entries_df.select(
            posexplode_outer(dates).alias("id", "day")
        ).fillna(0, "id")
        time_col = concat(col("day").cast("string"), lit(separator + time_of_day))
    fields = (args.source_name, time_col, args.type, args.description, args.value)
    lines_df = entries_df.select(
        col("id").cast("bigint").alias("line_id"),
        lit(f"command line {uuid4().hex}").alias("file_name"),
        lit(EXPENSE_KIND).alias("file_kind"),
        timestamp_literal(args.stamp.time).alias("loaded_at"),
        concat_ws("\t", *map(lit, fields)).alias("line_text"),
    )
    update_fn = partial(apply_expense_lines, lines=lines_df)
    return get_line_outcomes(
        Books(spark, args.books).update("add_expense", update_fn, args.stamp).result
    )


def _show_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table from the books, such as `rejects`, including its audit columns."""
    return Books(spark, args.books).snapshot(args.version).read_all(TABLES[args.table])


def _fold_books(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small incremental writes into their tables. Recommended as a nightly job."""
    update_fn = partial(fold_tables, tables=schemas.ALL_TABLES)
    Books(spark, args.books).update("fold_books", update_fn, args.stamp)


def _superseded_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders not referenced by the given version or any later one."""
    for path in Books(spark, args.books).superseded_folders(args.keep_from):
        print(path)


def _read_settlement_xml(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse the marketplace's XML settlement pages into financial feed rows."""
    return read_settlement_xml(spark, args.files, args.order_id_tag)


def _add_command(subparsers: Subparsers, handler: Callable) -> argparse.ArgumentParser:
    """Add a subcommand whose name and help text come from the handler's name and docstring."""
    description = inspect.getdoc(handler)
    command = subparsers.add_parser(
        handler.__name__.strip("_").replace("_", "-"),
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(run=handler)
    command.add_argument(
        "--user", help="the name for audit columns; default: Spark's user"
    )
    command.add_argument(
        "--output", metavar="FOLDER", help="add the whole result to this folder"
    )
    command.add_argument(
        "--output-format", choices=("parquet", "json", "csv"), default="parquet"
    )
    return command


def _add_job_commands(subparsers: Subparsers) -> None:
    options = _job_options(utc_now())
    for job in jobs.ALL:
        writes_books = job in jobs.LOADERS + jobs.STREAMS
        command = _add_command(subparsers, job)
        command.set_defaults(run=partial(_run_job, job))
        if writes_books:
            command.add_argument("folder", help="the input tables")
        else:
            command.add_argument("folder", help="books, or a folder of plain tables")
            command.add_argument(
                "--inputs", metavar="FOLDER", help="the feeds, if not in there"
            )
        command.add_argument(
            "--format", choices=FORMAT_OPTIONS, help="of the plain tables"
        )
        for name in inspect.getfullargspec(job).kwonlyargs:
            if name in options:
                base_kwargs = {
                    "default": argparse.SUPPRESS,
                    "required": writes_books and name == "books",
                }
                command.add_argument(
                    f"--{name.replace('_', '-')}", **base_kwargs | options[name]
                )


def _add_maintenance_commands(subparsers: Subparsers) -> None:
    def add_books_command(handler: Callable) -> argparse.ArgumentParser:
        command = _add_command(subparsers, handler)
        command.add_argument("--books", metavar="FOLDER", required=True)
        return command

    add_books_command(_create_books)
    add_books_command(_fold_books)

    command = add_books_command(_add_vendor)
    command.add_argument("name")
    command.add_argument("--description", default="")

    command = add_books_command(_load_files)
    command.add_argument("kind", choices=FILE_LOADERS)
    command.add_argument("files", nargs="+")

    command = add_books_command(_add_expense)
    for name in ("source-name", "time", "type", "description", "value"):
        command.add_argument(f"--{name}", required=True)
    command.add_argument(
        "--frequency", choices=RECURRENCES, help="repeat it from its time on"
    )
    command.add_argument(
        "--through", type=date.fromisoformat, help="the last day; default: today"
    )

    command = add_books_command(_show_table)
    command.add_argument("table", choices=TABLES, metavar="TABLE")
    command.add_argument("--version", type=int, help="default: the newest")

    command = add_books_command(_superseded_folders)
    command.add_argument("--keep-from", type=int, metavar="VERSION", required=True)

    command = _add_command(subparsers, _read_settlement_xml)
    command.add_argument("files", nargs="+")
    command.add_argument("--order-id-tag", default="OrderId")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Keep a marketplace seller's books."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_job_commands(subparsers)
    _add_maintenance_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session()
    args.stamp = Stamp(args.user or spark.sparkContext.sparkUser())
    try:
        result = args.run(spark, args)
    except (ValueError, MissingTableError) as error:
        parser.exit(2, f"tillbook: {error}\n")
    if result is None:
        return
    if args.output:
        result.write.save(args.output, args.output_format, mode="append", header=True)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
