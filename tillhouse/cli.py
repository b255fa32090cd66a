"""Command-line interface. Exits with status 1 if a file was rejected, a check failed or a job had no input."""

import argparse
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from inspect import Parameter, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.mart import catalog
from tillhouse.plans.extract import run_extract
from tillhouse.plans.ledger import latest_batches
from tillhouse.plans.load import run_load
from tillhouse.plans.replay import run_replay
from tillhouse.plans.run import (
    RejectedDeliveryError,
    refresh_staging_and_mart,
    load_delivery,
)
from tillhouse.plans.setup import prepare
from tillhouse.plans.stored_settings import (
    read_salt,
    resolve_settings,
    stop_pseudonymizing,
    read_stored_settings,
)
from tillhouse.plans.transform import run_transform
from tillhouse.profiling.report import write_report
from tillhouse.quality.flags import summarize_flags
from tillhouse.quality.unknown_members import count_unknown_member_usage
from tillhouse.quality.validation import ERROR, validate_mart
from tillhouse.schema import FACT_SALES, LOAD_BATCH, SALES_CLEAN, WAREHOUSE_TABLES
from tillhouse.session import build_session
from tillhouse.settings import Settings, SettingsError
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import EmptyLayerError, MissingTableError, Warehouse

_USER_ERRORS = (
    EmptyLayerError,
    MissingTableError,
    RejectedDeliveryError,
    SettingsError,
    FileNotFoundError,
    FileExistsError,
)


class Commands:
    """CLI subcommands, one per public method. A method returns True to report a problem."""

    def __init__(
        self,
        spark: SparkSession,
        changed_settings: Mapping[str, object],
        reveal_names: bool,
    ):
        self._spark = spark
        self._changed_settings = changed_settings
        self._reveal_names = reveal_names

    def init(self, warehouse: str) -> None:
        """create the layers, the calendar and the Unknown members"""
        prepare(*self._configure(warehouse))

    def run(self, source: str, warehouse: str) -> bool:
        """take CSV files through all layers"""
        dwh, settings = self._configure(warehouse)
        report = load_delivery(dwh, Delivery.from_folder(self._spark, source), settings)
        print(report)
        return bool(report.refused_files)

    def extract(self, source: str, warehouse: str) -> bool:
        """land CSV files in the raw layer, one batch per file"""
        files_df = run_extract(
            self._open(warehouse), Delivery.from_folder(self._spark, source)
        ).files
        return not _show_summary(files_df).dropna(subset="failure").isEmpty()

    def transform(self, warehouse: str, rebuild: bool, batch: int | None) -> None:
        """cleanse the raw layer into staging and the quarantine"""
        dwh, settings = self._configure(warehouse)
        print(run_transform(dwh, settings, rebuild=rebuild, batch_id=batch))
        _show_summary(summarize_flags(dwh.read(SALES_CLEAN)))

    def load(self, warehouse: str, rebuild: bool) -> None:
        """upsert staging into the dimensions and the fact"""
        dwh, settings = self._configure(warehouse)
        _show_summary(run_load(dwh, settings, rebuild=rebuild))
        _show_summary(count_unknown_member_usage(dwh.read(FACT_SALES)))

    def resume(self, warehouse: str, rebuild: bool) -> None:
        """transform and load whatever the raw layer holds, as after a failure"""
        print(refresh_staging_and_mart(*self._configure(warehouse), rebuild=rebuild))

    def replay(self, warehouse: str) -> None:
        """recover the quarantined records that pass today's rules"""
        _show_summary(run_replay(self._open(warehouse)).groupBy("outcome").count())

    def validate(self, warehouse: str) -> bool:
        """check the mart and keep the results as history"""
        results_df = _show_summary(validate_mart(*self._configure(warehouse)))
        return not results_df.filter(
            ~results_df.passed & (results_df.severity == ERROR)
        ).isEmpty()

    def profile(self, source: str, report: str) -> None:
        """write a findings report on CSV files without loading them"""
        _show_summary(
            write_report(
                materialize(Delivery.from_folder(self._spark, source).records()), report
            )
        )

    def compact(self, warehouse: str) -> None:
        """merge the small files that frequent loads leave behind"""
        dwh = self._open(warehouse)
        for table in WAREHOUSE_TABLES:
            dwh.compact(table)

    def inspect(self, warehouse: str) -> None:
        """list the tables and views with their row counts"""
        _show_summary(catalog.list_tables_and_views(self._open(warehouse)))

    def batches(self, warehouse: str, limit: int = 10) -> None:
        """show the latest ledger batches"""
        _show_summary(latest_batches(self._open(warehouse).read(LOAD_BATCH), limit))

    def sql(
        self,
        warehouse: str,
        statement: str,
        limit: int = 100,
        output: str | None = None,
    ) -> None:
        """run Spark SQL on the tables and views"""
        catalog.register_views(self._open(warehouse))
        result_df = self._spark.sql(statement)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(limit, truncate=False)

    def _open(self, location: str) -> Warehouse:
        return self._configure(location)[0]

    def _configure(self, location: str) -> tuple[Warehouse, Settings]:
        """Return the warehouse and its stored settings after applying and persisting the command-line overrides."""
        warehouse = Warehouse(self._spark, location)
        if self._reveal_names:
            stop_pseudonymizing(warehouse)
        return warehouse, resolve_settings(
            warehouse,
            replace(read_stored_settings(warehouse), **self._changed_settings),
        )


# Maps each command parameter to its argparse argument name and options.
_ARGUMENTS = {
    "source": ("source", {"help": "a CSV file, or a folder of them"}),
    "warehouse": ("warehouse", {"help": "the warehouse's folder"}),
    "report": ("report", {"help": "a new or empty folder for the report"}),
    "statement": ("statement", {"help": "one SQL query"}),
    "rebuild": (
        "--rebuild",
        {
            "action": "store_true",
            "help": "process all rows, not only those that are new",
        },
    ),
    "batch": (
        "--batch",
        {"type": int, "metavar": "ID", "help": "tag the rows with this batch id"},
    ),
    "limit": (
        "--limit",
        {
            "type": int,
            "metavar": "ROWS",
            "help": "how many rows to show (default: %(default)s)",
        },
    ),
    "output": (
        "--output",
        {
            "metavar": "FOLDER",
            "help": "write the whole result to this new folder as Parquet",
        },
    ),
}


def _show_summary(summary_df: DataFrame) -> DataFrame:
    """Print all rows of a job's summary."""
    summary_df.show(summary_df.count(), truncate=False)
    return summary_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A store chain's sales warehouse on Spark."
    )
    settings_group = parser.add_argument_group(
        "settings", "They are stored with the warehouse and hold for later commands."
    )
    settings_group.add_argument("--outlier-threshold", type=int, metavar="UNITS")
    settings_group.add_argument(
        "--calendar-start", type=date.fromisoformat, metavar="DAY"
    )
    settings_group.add_argument(
        "--calendar-end", type=date.fromisoformat, metavar="DAY"
    )
    privacy_group = settings_group.add_mutually_exclusive_group()
    privacy_group.add_argument(
        "--salt-file",
        type=Path,
        help="replace customer names by pseudonyms keyed with its text",
    )
    privacy_group.add_argument(
        "--reveal-names",
        action="store_true",
        help="give up the pseudonyms and use real names again",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=method.__doc__)
            for parameter in _get_command_parameters(name):
                flag, options = _ARGUMENTS[parameter.name]
                default = (
                    {}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(flag, **options, **default)
    return parser


def _get_command_parameters(command: str) -> list[Parameter]:
    return list(signature(getattr(Commands, command)).parameters.values())[1:]


def _changed_settings(args: argparse.Namespace) -> dict[str, object]:
    overrides = {
        "quantity_outlier_threshold": args.outlier_threshold,
        "calendar_start": args.calendar_start,
        "calendar_end": args.calendar_end,
    }
    if args.salt_file:
        salt_file = str(args.salt_file.resolve())
        overrides |= {
            "pseudonymize_customers": True,
            "salt_file": salt_file,
            "pseudonym_salt": read_salt(salt_file),
        }
    return {name: value for name, value in overrides.items() if value is not None}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        command = getattr(
            Commands(build_session(), _changed_settings(args), args.reveal_names),
            args.command,
        )
        return int(
            bool(
                command(
                    *(
                        getattr(args, parameter.name)
                        for parameter in _get_command_parameters(args.command)
                    )
                )
            )
        )
    except _USER_ERRORS as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
