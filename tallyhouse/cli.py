"""Load, query and look after a warehouse from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import loading, upkeep
from tallyhouse.layers import facts
from tallyhouse.layers.summary import WINDOW_DAYS
from tallyhouse.operators.profile import null_profile
from tallyhouse.publishing import publish_gold, summarize_published_months
from tallyhouse.quality import landing_checks
from tallyhouse.reports.catalog import REPORTS
from tallyhouse.session import build_session
from tallyhouse.sources.landing import read_lines
from tallyhouse.sources.storage import Location
from tallyhouse.warehouse import AUDIT, LAYERS, Warehouse

type Command = Callable[[Warehouse, argparse.Namespace], DataFrame]

_LANDING_HELP = "folder with a folder of CSV files per feed"
_LANDING_CHECKS = {
    "headers": landing_checks.header_drift,
    "rescued": landing_checks.rescued_fields,
    "copies": landing_checks.duplicate_files,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = options.run(
        Warehouse.at(spark, options.tables, options.checkpoints), options
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_settings(options: argparse.Namespace) -> loading.Settings:
    return loading.Settings(
        apply_corrections=options.apply_corrections,
        policy_days=options.policy_days,
        window_days=None if options.exact_summary else options.window_days,
        multiline=not options.single_line,
        infer_types=options.infer_types,
    )


def _load(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    loading.load_warehouse(
        warehouse.spark,
        options.landing,
        options.tables,
        options.checkpoints,
        _build_settings(options),
    )
    return upkeep.row_counts(warehouse)


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    loading.rebuild_fact(warehouse, options.feed, _build_settings(options))
    return upkeep.row_counts(warehouse)


def _withdraw(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    loading.withdraw_deliveries(
        warehouse, options.feed, options.files, _build_settings(options)
    )
    return upkeep.row_counts(warehouse)


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    target = Location(warehouse.spark, options.to)
    publish_gold(warehouse, target)
    return summarize_published_months(warehouse, target).select(
        "table_name", "month_id", "row_count"
    )


def _compact(warehouse: Warehouse, _options: argparse.Namespace) -> DataFrame:
    layouts = upkeep.cluster_by_date(warehouse)
    upkeep.compact_fragmented(table for _, _, table in warehouse.tables())
    return layouts


def _list_unused_folders(
    warehouse: Warehouse, _options: argparse.Namespace
) -> DataFrame:
    return upkeep.unused_folders(warehouse)


def _show(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return warehouse.table(options.layer, options.table).read(options.version)


def _profile(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return null_profile(_show(warehouse, options))


def _inspect(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    lines = read_lines(Location(warehouse.spark, options.landing))
    if options.check == "schemas":
        return landing_checks.infer_schemas(
            lines, warehouse.audit(landing_checks.SCHEMAS_TABLE)
        )
    return _LANDING_CHECKS[options.check](lines)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    build_report, table_names = REPORTS[options.name]
    return build_report(*map(warehouse.gold, table_names))


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    warehouse.register_views()
    return warehouse.spark.sql(options.query)


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--tables", required=True, help="folder of the warehouse's tables")
    add("--checkpoints", required=True, help="folder of the jobs' progress records")
    add("--rows", type=int, default=30, help="rows of the result to print")
    add("--output", help="write the whole result to this new Parquet folder instead")
    return parser


def _build_load_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--apply-corrections",
        action="store_true",
        help="let a resent line replace the first",
    )
    add(
        "--policy-days",
        type=int,
        default=facts.RETURN_POLICY_DAYS,
        help="days to return an order",
    )
    add(
        "--window-days",
        type=int,
        default=WINDOW_DAYS,
        help="latest days of the summary to redo",
    )
    add(
        "--exact-summary",
        action="store_true",
        help="follow every change, however old its day",
    )
    add(
        "--single-line",
        action="store_true",
        help="read every CSV line as a row of its own",
    )
    add(
        "--infer-types",
        action="store_true",
        help="type a fact's bronze table by its first file",
    )
    return parser


def _build_table_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("layer", choices=(*LAYERS, AUDIT))
    parser.add_argument("table")
    parser.add_argument("--version", type=int, help="an earlier version of the table")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, help_text: str, *extra_parents
    ) -> argparse.ArgumentParser:
        parents = [_build_common_parser(), *extra_parents]
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command(
        "load",
        _load,
        "refresh the dimensions and load new fact files",
        _build_load_parser(),
    )
    load.add_argument("--landing", required=True, help=_LANDING_HELP)

    rebuild = add_command(
        "rebuild", _rebuild, "redo silver and gold from bronze", _build_load_parser()
    )
    rebuild.add_argument("feed", choices=[fact.name for fact in facts.FACTS])

    withdraw = add_command(
        "withdraw", _withdraw, "take faulty files back out", _build_load_parser()
    )
    withdraw.add_argument("feed", choices=[fact.name for fact in facts.FACTS])
    withdraw.add_argument(
        "files", nargs="+", help="names within the feed's landing folder"
    )

    publish = add_command(
        "publish", _publish, "write the gold tables as plain Parquet for other tools"
    )
    publish.add_argument("--to", required=True, help="folder of the published tables")

    add_command(
        "compact",
        _compact,
        "lay the gold facts out by date, and compact fragmented tables",
    )
    add_command(
        "unused",
        _list_unused_folders,
        "list the data folders that only earlier table versions need",
    )

    add_command("show", _show, "preview a table", _build_table_parser())
    add_command(
        "profile",
        _profile,
        "count the nulls and blanks of each column",
        _build_table_parser(),
    )

    inspect = add_command(
        "inspect", _inspect, "check the landing files without loading them"
    )
    inspect.add_argument("check", choices=[*_LANDING_CHECKS, "schemas"])
    inspect.add_argument("--landing", required=True, help=_LANDING_HELP)

    report = add_command("report", _report, "run a report on the gold tables")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )

    sql = add_command(
        "sql", _sql, "query the tables, which are named like gold_order_items"
    )
    sql.add_argument("query")
    return parser
