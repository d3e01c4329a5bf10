"""The command line: `python -m martwright COMMAND --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from martwright import checks, queries
from martwright.plans import (
    analysis,
    build,
    calendar_tables,
    elt,
    exploration,
    loading,
    validation,
)
from martwright.plans.dictionary import data_dictionary
from martwright.plans.marts import dim_date
from martwright.plans.predictions import (
    predict_churn_risk,
    predict_repeat_buyer_propensity,
)
from martwright.plans.retention import purchases
from martwright.session import create_session
from martwright.settings import Settings
from martwright.sources.landing import (
    EARLIEST_MODIFICATION,
    DropFolder,
    FileTable,
    Landing,
)
from martwright.sources.schemas import SOURCES, Source
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse
from martwright.streaming import order_feed, order_items
from martwright.streaming.batches import DEFAULT_BUCKETS
from martwright.streaming.file_loads import load_new_files

MAX_DISPLAY_ROWS = 100
STREAMS = ("orders", "daily-activity", "fact", "monthly-sales", "quality-gate")


class Commands:
    """One method per command. Those that run checks return the process's exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.settings = (
            Settings.from_file(options.settings) if options.settings else Settings()
        )
        self.warehouse = Warehouse(
            spark, options.warehouse, options.raw, options.database
        )

    def load(self) -> None:
        """Load delivered CSV files into the raw tables."""
        landing = self._landing()
        if self.options.incremental:
            load_new_files(
                landing,
                self.warehouse,
                self.options.files_per_batch,
                self.options.every,
            ).awaitTermination()
        else:
            loading.load_raw_tables(landing, self.warehouse)
        _show(loading.build_load_report(self.warehouse, landing.sources))

    def infer(self) -> None:
        """Load the sources declared in the settings, taking their columns and types from their files."""
        declared = self.settings.sources_to_infer()
        if not declared:
            raise SystemExit(
                "infer needs --settings with at least one [declared_sources.NAME]"
            )
        loaded = loading.load_inferred_tables(self._landing(declared), self.warehouse)
        _show(
            loading.build_column_report(self.warehouse, loaded).orderBy(
                "source", "column_name"
            )
        )

    def profile(self) -> None:
        """Export the exploration reports on the raw tables."""
        self._list_exports(exploration.profile_raw_layer(self.warehouse))

    def build(self) -> None:
        """Publish the staging views and rebuild the marts."""
        built = build.build_models(
            self.warehouse,
            self.options.select,
            self.settings.first_day,
            self.settings.last_day,
        )
        print("built", ", ".join(built))

    def document(self) -> None:
        """Export a data dictionary of the published models."""
        self._list_exports(
            self.warehouse.export_all(
                {"data_dictionary": data_dictionary(self.warehouse)}
            )
        )

    def validate(self) -> int:
        """Run the warehouse's own checks, and exit with 1 if any is an error."""
        choice = self.options.select, self.options.kind, self.settings.thresholds
        if self.options.store_failures:
            validation.store_failures(self.warehouse, validation.select_checks(*choice))
        return _get_exit_code(validation.validate_warehouse(self.warehouse, *choice))

    def check(self) -> int:
        """Run the checks declared in a TOML or JSON file, and exit with 1 if any is an error."""
        options = self.options
        chosen = checks.select_declarations(
            checks.load_declarations(options.file), options.select, options.kind
        )
        if options.store_failures:
            validation.store_failures(self.warehouse, chosen, "declared_check_failures")
        report = checks.validate(
            self.spark, build.make_published_model_reader(self.warehouse), chosen
        )
        return _get_exit_code(self.warehouse.replace("declared_check_report", report))

    def export(self) -> None:
        """Export monthly sales, top categories and customer segments as CSV."""
        self._list_exports(
            analysis.export_analysis(self.warehouse, self.settings.segment_rules)
        )

    def elt(self) -> int:
        """Load, build, validate and export, and exit with 1 afterwards if any check is an error."""
        outputs = elt.run_elt(
            self._landing(), self.warehouse, self.options.stage, self.settings
        )
        report = outputs.pop(validation.REPORT_TABLE, None)
        self._list_exports(outputs)
        return 0 if report is None else _get_exit_code(report)

    def refresh(self) -> None:
        """Append newly delivered files to the raw tables and rebuild the marts."""
        _show(
            elt.refresh_warehouse(
                self._landing(), self.warehouse, self.settings
            ).orderBy("model")
        )

    def calendars(self) -> None:
        """Write the tables date_dimension and fiscal_calendar."""
        options = self.options
        span = (self.spark, options.start, options.end)
        fiscal = calendar_tables.build_retail_calendar(
            *span, options.year_end_month, options.week_start_day
        )
        self.warehouse.replace(
            "date_dimension", calendar_tables.build_day_calendar(*span)
        )
        self.warehouse.replace("fiscal_calendar", fiscal)
        print("wrote date_dimension, fiscal_calendar")

    def predict(self) -> None:
        """Score customers from the marts, and write the scores and their held-out quality as tables."""
        options = self.options
        read = build.make_published_model_reader(self.warehouse)
        marts = read("fact_orders"), read("dim_customers"), read("dim_date")
        if options.model == "churn":
            prediction = predict_churn_risk(purchases(*marts), options.cutoff)
        else:
            by_product = purchases(*marts, "product_key")
            prediction = predict_repeat_buyer_propensity(
                by_product, read, options.cutoff, options.known_until
            )
        self.warehouse.replace(f"{options.model}_scores", prediction.scores)
        _show(self.warehouse.replace(f"{options.model}_quality", prediction.quality))

    def stream(self) -> None:
        """Keep a table current from the Parquet tables that grow in the --raw folder."""
        options = self.options
        tables = TableFolder(self.spark, options.raw)
        target = {"warehouse": self.warehouse, "interval": options.every}
        keyed = target | {"buckets": options.buckets}

        def arriving(name: str) -> DataFrame:
            return tables.stream(name, options.files_per_batch)

        match options.job:
            case "orders":
                query = order_feed.upsert_orders(
                    arriving("order_feed"), tables.read("raw_orders"), **keyed
                )
            case "daily-activity":
                query = order_feed.maintain_daily_activity(
                    arriving("order_feed"), **target
                )
            case "fact":
                query = order_items.maintain_fact_orders(
                    arriving("raw_order_items"), arriving("raw_orders"), **keyed
                )
            case "monthly-sales":
                known = tables.read("raw_orders"), dim_date(
                    self.spark, self.settings.first_day, self.settings.last_day
                )
                query = order_items.maintain_monthly_sales(
                    arriving("raw_order_items"), *known, **keyed
                )
            case _:
                known = tables.read("raw_products"), tables.read("raw_sellers")
                query = order_items.gate_order_items(
                    arriving("raw_order_items"), *known, **target
                )
        query.awaitTermination()

    def query(self) -> None:
        """Run a ready-made query on the tables in the --raw folder, and store its result as a table."""
        name = self.options.name
        _show(
            self.warehouse.replace(
                f"report_{name}", discover_queries()[name](self.spark, self.options.raw)
            )
        )

    def _landing(self, sources: Sequence[Source] = ()) -> Landing:
        options = self.options
        kind = FileTable if options.file_table else DropFolder
        sources = sources or self.settings.sources(options.source)
        return kind(self.spark, options.landing, sources, options.modified_after)

    def _list_exports(self, exports: Mapping[str, DataFrame]) -> None:
        for name in exports:
            print(f"{name}: {self.warehouse.export_path(name)}")


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=80)


def _get_exit_code(report: DataFrame) -> int:
    failed = report.filter("status <> 'pass'").orderBy("check_number")
    _show(failed.select("check_name", "status", "failures", "problem"))
    _show(checks.summarise(report))
    return 0 if checks.has_passed(report) else 1


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of `(spark, data_dir)` in `martwright.queries`, by name."""
    modules = [
        import_module(found.name)
        for found in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds the tables and exports",
    )
    common.add_argument(
        "--raw", help="a folder of <table>.parquet inputs, which is only read"
    )
    common.add_argument(
        "--database",
        help="a catalog database in which to publish tables and views for SQL users",
    )
    common.add_argument(
        "--settings",
        help="a TOML file with days, thresholds, segment rules and file patterns",
    )
    common.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )

    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument("landing", help="the drop folder")
    delivery.add_argument(
        "--file-table",
        action="store_true",
        help="read the files from its landing_files.parquet",
    )
    delivery.add_argument(
        "--source",
        nargs="+",
        choices=[source.name for source in SOURCES],
        help="only these",
    )
    delivery.add_argument(
        "--modified-after",
        default=EARLIEST_MODIFICATION,
        help="ignore older files (UTC)",
    )

    batches = argparse.ArgumentParser(add_help=False)
    batches.add_argument(
        "--files-per-batch", type=int, help="the most input files to take in one batch"
    )
    batches.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )

    selection = argparse.ArgumentParser(add_help=False)
    selection.add_argument(
        "--select",
        nargs="+",
        default=(),
        help="only these models, or the layer staging or marts",
    )
    kinds = argparse.ArgumentParser(add_help=False)
    kinds.add_argument(
        "--kind", nargs="+", default=(), help="only these kinds of check"
    )
    kinds.add_argument(
        "--store-failures", action="store_true", help="also store every offending row"
    )

    parser = argparse.ArgumentParser(
        prog="martwright", description="Marketplace data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def command(
        method: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        text = method.__doc__
        return subparsers.add_parser(
            method.__name__, parents=[common, *parents], help=text, description=text
        )

    command(Commands.load, delivery, batches).add_argument(
        "--incremental",
        action="store_true",
        help="append unseen files instead of replacing the tables",
    )
    command(Commands.infer, delivery)
    command(Commands.profile)
    command(Commands.build, selection)
    command(Commands.document)
    command(Commands.validate, selection, kinds)
    command(Commands.check, selection, kinds).add_argument(
        "file", help="the declared checks"
    )
    command(Commands.export)
    command(Commands.elt, delivery).add_argument(
        "--stage", nargs="+", choices=elt.STAGES, default=elt.STAGES
    )
    command(Commands.refresh, delivery)
    calendars = command(Commands.calendars)
    calendars.add_argument(
        "--start", type=date.fromisoformat, default=calendar_tables.CALENDAR_START
    )
    calendars.add_argument(
        "--end",
        type=date.fromisoformat,
        default=calendar_tables.CALENDAR_END,
        help="excluded",
    )
    calendars.add_argument("--year-end-month", type=int, default=1)
    calendars.add_argument("--week-start-day", type=int, default=1, help="1 is Sunday")
    predict = command(Commands.predict)
    predict.add_argument("model", choices=("churn", "repeat_buyer"))
    predict.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="learn only from before this day",
    )
    predict.add_argument(
        "--known-until",
        type=date.fromisoformat,
        default=date.today(),
        help="where the data ends",
    )
    stream = command(Commands.stream, batches)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="for the tables made on the first run",
    )
    command(Commands.query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command in ("stream", "query") and not options.raw:
        parser.error(f"{options.command} needs --raw")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    return (
        getattr(Commands(create_session(options.master), options), options.command)()
        or 0
    )
