"""The command line. The exit status is 1 if a quality check fails, and 2 for unusable input."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from studiolake.jobs import extract, incremental, refresh, validate
from studiolake.jobs.catalog import KpiCatalog
from studiolake.models import churn, no_shows, segments
from studiolake.operators.dashboard import Selection
from studiolake.plans import REPORTS, Star
from studiolake.plans.stored import load_star_from_warehouse
from studiolake.plans.tables import with_check_in_attendance
from studiolake.policy import Policy, PolicyMismatch
from studiolake.session import start_session
from studiolake.sources.database import Database
from studiolake.sources.folders import Folder
from studiolake.sources.operational import Sources
from studiolake.sources.schemas import EXTRACTED_TABLES, SOURCE_SCHEMAS, SchemaError
from studiolake.sources.store import TableStore
from studiolake.sources.warehouse import Holder, Warehouse
from studiolake.streaming import live_tables
from studiolake.streaming.feed import Feed

log = logging.getLogger(__name__)

SUCCESS, CHECKS_FAILED, BAD_INPUT = 0, 1, 2

ALL_REPORTS = REPORTS | {
    "churn_driver_coefficients": churn.churn_driver_coefficients,
    "engagement_segments": segments.engagement_segments,
}
MODELS = {
    "early_churn_score": churn.early_churn_score,
    "no_show_risk": no_shows.no_show_risk,
}


class UsageError(ValueError):
    """The options cannot be followed."""


class Run:
    """One call of the command line, with a method per command that returns the exit status."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.policy = Policy(as_of=options.as_of or datetime.now(UTC).date())
        # Checked first, because a merge cannot tell what changed a second time.
        if options.output and Folder(spark, options.output).has(""):
            raise UsageError(f"the output folder {options.output} exists already")

    def extract(self) -> int:
        """Copy the operational tables into a landing store."""
        tables = self.options.tables
        self._emit(
            extract.source_extract(self.spark, self._sources(), self._target(), tables)
        )
        return SUCCESS

    def refresh(self) -> int:
        """Build and validate the warehouse, and load it if every check passes."""
        arguments = self.spark, self._sources(), self._target(), self.policy
        if self.options.quarantine:
            self._emit(refresh.warehouse_refresh_quarantined(*arguments))
            return SUCCESS
        result = refresh.refresh_warehouse(*arguments, dry_run=self.options.dry_run)
        if self.options.dry_run:
            self._emit(validate.check_report(self.spark, result.checks))
        else:
            self._emit(result.table_report(self.spark))
        return CHECKS_FAILED if result.failures else SUCCESS

    def validate(self) -> int:
        """Run the quality checks on a stored warehouse."""
        checks = validate.validate_warehouse(Warehouse(self._target()))
        self._emit(validate.check_report(self.spark, checks))
        return SUCCESS if all(check.passed for check in checks) else CHECKS_FAILED

    def report(self) -> int:
        """Compute one report."""
        report = ALL_REPORTS[self.options.name]
        selection = Selection(self.options.class_type, self.options.time_slot)
        filters = {} if selection == Selection() else {"selection": selection}
        if not filters.keys() <= inspect.signature(report).parameters.keys():
            raise UsageError(f"{self.options.name} takes no filters")
        self._emit(report(self.spark, self._star(), **filters))
        return SUCCESS

    def publish(self) -> int:
        """Store the KPI views as tables, for dashboards to read."""
        catalog = KpiCatalog(self._sources(), self._star().policy, self._warehouse())
        catalog.export(self._target())
        return SUCCESS

    def train(self) -> int:
        """Train a model, store it and give its scores."""
        self._emit(MODELS[self.options.name](self.spark, self._star(), self._store()))
        return SUCCESS

    def score_members(self) -> int:
        """Give every member's churn risk by the stored model."""
        self._emit(churn.score_members(self._store(), self._star().member_features_30d))
        return SUCCESS

    def merge_bookings(self) -> int:
        """Merge a delivery of new bookings and outcomes into the stored booking facts."""
        name = self.options.delivery
        incremental.merge_booking_batch(
            self._store(), name, self._sources(), self.policy
        )
        return SUCCESS

    def merge_members(self) -> int:
        """Merge the current member dimension into the stored one."""
        current = Star(self._sources(), self.policy).dim_members
        self._emit(
            incremental.merge_member_dimension(self._store(), current, self.policy)
        )
        return SUCCESS

    def stream(self) -> int:
        """Keep a live table current from arriving files."""
        feed = Feed(self.options.feed, interval=self.options.interval)
        query = live_tables.start_live_table_stream(
            self.options.name, feed, self._store(), self._sources(), self.policy
        )
        query.awaitTermination()
        return SUCCESS

    def _sources(self) -> Sources:
        place = self.options.source
        if self.options.landing or place.startswith("jdbc:"):
            sources = Sources.from_tables(self._holder("source"))
        else:
            defaults = self.policy if self.options.fill_defaults else None
            sources = Sources.from_files(self.spark, place, defaults)
        return with_check_in_attendance(sources) if self.options.check_ins else sources

    def _warehouse(self) -> Warehouse | None:
        return Warehouse(self._holder("warehouse")) if self.options.warehouse else None

    def _star(self) -> Star:
        if warehouse := self._warehouse():
            policy = warehouse.policy(fallback=self.policy)
            policy = replace(policy, as_of=self.options.as_of or policy.as_of)
            return load_star_from_warehouse(warehouse, self._sources(), policy)
        return Star(self._sources(), self.policy)

    def _store(self) -> TableStore:
        return TableStore(self.spark, self.options.target)

    def _target(self) -> Holder:
        return self._holder("target")

    def _holder(self, side: str) -> Holder:
        """The source, target or warehouse. Its own database settings go before the common ones."""
        options = vars(self.options)
        if not options[side].startswith("jdbc:"):
            return TableStore(self.spark, options[side])
        file = options[f"{side}_connection"] or options["connection"]
        schema = options[f"{side}_schema"] or options["schema"]
        properties = json.loads(file.read_text()) if file else {}
        return Database(
            self.spark, options[side], properties, schema, options["connections"]
        )

    def _emit(self, result: DataFrame) -> None:
        """Store a result, or show it. Only a job's report of a few rows comes without a choice."""
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            rows = self.options.preview
            result.show(result.count() if rows is None else rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The grammar of the command line."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the reporting date (default: that of --warehouse, else today in UTC)",
    )
    jdbc = common.add_argument_group("database settings, for all sides or for one")
    for prefix in ("--", "--source-", "--target-", "--warehouse-"):
        jdbc.add_argument(f"{prefix}connection", type=Path, metavar="JSON_FILE")
        jdbc.add_argument(f"{prefix}schema", metavar="NAME")
    jdbc.add_argument(
        "--connections", type=int, default=8, help="per table (default: 8)"
    )

    output = "new folder for the whole result as Parquet"
    summary = argparse.ArgumentParser(add_help=False)
    summary.add_argument("--output", help=f"{output}; else it is shown")
    rows = argparse.ArgumentParser(add_help=False)
    destination = rows.add_mutually_exclusive_group(required=True)
    destination.add_argument("--output", help=output)
    destination.add_argument(
        "--preview", type=int, metavar="ROWS", help="only show so many rows"
    )
    once = argparse.ArgumentParser(add_help=False)
    once.add_argument("--output", required=True, help=output)

    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--source", required=True, help="folder of <table>.parquet, or JDBC URL"
    )
    flags = {
        "--landing": "the source is the target of an earlier extract",
        "--fill-defaults": "fill columns that the files omit with the database's defaults",
    }
    for flag, meaning in flags.items():
        reading.add_argument(flag, action="store_true", help=meaning)

    top = argparse.ArgumentParser(prog="studiolake", description=__doc__)
    commands = top.add_subparsers(required=True, metavar="command")

    def command(action, *parents, target: str | None = None) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, parents=[common, *parents], help=action.__doc__)
        sub.set_defaults(action=action, check_ins=False, output=None, preview=None)
        if target:
            sub.add_argument("--target", required=True, help=target)
        return sub

    command(
        Run.extract, reading, summary, target="landing folder or JDBC URL"
    ).add_argument(
        "--tables",
        nargs="+",
        choices=SOURCE_SCHEMAS,
        default=EXTRACTED_TABLES,
        metavar="TABLE",
    )
    refreshing = command(
        Run.refresh, reading, summary, target="warehouse folder or JDBC URL"
    )
    mode = refreshing.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="report all checks, load nothing"
    )
    mode.add_argument(
        "--quarantine", action="store_true", help="set aside rows that fail checks"
    )
    command(Run.validate, summary, target="warehouse folder or JDBC URL")
    reporting = command(Run.report, reading, rows)
    reporting.add_argument(
        "name", choices=ALL_REPORTS, metavar="name", help="%(choices)s"
    )
    reporting.add_argument(
        "--class-type", help="filter a dashboard page by this class type"
    )
    reporting.add_argument(
        "--time-slot", help="filter a dashboard page by this time slot"
    )
    training = command(Run.train, reading, once, target="folder for the model")
    training.add_argument("name", choices=MODELS)
    publishing = command(
        Run.publish, reading, target="folder or JDBC URL for the views"
    )
    scoring = command(Run.score_members, reading, rows, target="folder of the model")
    for sub in (reporting, training, publishing, scoring):
        sub.add_argument(
            "--warehouse", help="read this stored warehouse instead of rebuilding it"
        )
    for sub in (refreshing, reporting, training, publishing, scoring):
        sub.add_argument(
            "--check-ins", action="store_true", help="take attendance from check_ins"
        )
    command(
        Run.merge_bookings, reading, target="folder of the stored facts"
    ).add_argument(
        "--delivery", required=True, help="a name that is unique to this delivery"
    )
    command(Run.merge_members, reading, once, target="folder of the stored dimension")
    streaming = command(Run.stream, reading, target="folder of the live tables")
    streaming.add_argument("name", choices=live_tables.LIVE_TABLES)
    streaming.add_argument(
        "--feed", required=True, help="folder where files arrive, by table"
    )
    streaming.add_argument(
        "--interval", help='keep running, and poll this often: "1 minute"'
    )
    return top


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("studiolake").setLevel(logging.INFO)
    try:
        return options.action(Run(start_session("studiolake"), options))
    except refresh.ValidationFailed as error:
        log.error("%s", error)
        return CHECKS_FAILED
    except (SchemaError, PolicyMismatch, UsageError) as error:
        log.error("%s", error)
        return BAD_INPUT
