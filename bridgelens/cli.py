"""Command-line interface with one command per job, run against the workspace given by `--out`.

Validation commands exit with status 1 if a check fails. Any command exits with status 2 if its
input or a required column is missing.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bridgelens.catalog import QUERIES, STREAMS
from bridgelens.ingest.blocks import BlockRange
from bridgelens.ingest.logs import decode_logs
from bridgelens.ingest.transactions import normalize
from bridgelens.models import publish
from bridgelens.operators.rows import MissingColumnsError
from bridgelens.plans import extract, nightly, run, transform
from bridgelens.scratch import scratch_scope
from bridgelens.session import build_session
from bridgelens.settings import DEFAULTS, Settings
from bridgelens.sources import exports, extracts, milestones
from bridgelens.sources.csv_lines import LINE_STATE_COLUMN
from bridgelens.sources.dataset import Dataset
from bridgelens.sources.jdbc import Database
from bridgelens.sources.workspace import Workspace
from bridgelens.warehouse import ledger, loads, merges, refresh

log = logging.getLogger(__name__)

CHECK_FAILED, INPUT_MISSING = 1, 2
_MAX_DISPLAY_ROWS = 50
_SETTING_TYPES = {
    "start_date": date.fromisoformat,
    "end_date": date.fromisoformat,
    "as_of": date.fromisoformat,
    "bridge_address": str,
    "event_topic": str,
    "base_network": str,
    "target_network": str,
    "whale_eth": Decimal,
    "churn_months": int,
    "horizon": int,
}
_ARGUMENTS = {
    "data": {"help": "the folder of input tables"},
    "path": {"help": "the file or folder to read"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "for example: SELECT * FROM cohort_retention"},
    "job": {"choices": sorted(STREAMS)},
    "initial_before": {
        "type": date.fromisoformat,
        "help": "earlier loads form the first batch",
    },
    "logs": {"help": "a new extract of raw logs"},
    "transactions": {"help": "a new extract of raw transactions"},
    "wallets": {"nargs": "+", "help": "the senders to look up"},
    "--data": {
        "help": "a folder of input tables to read in place of the workspace's warehouse"
    },
    "--raw": {"help": "raw CSV or Parquet to read in place of the workspace's"},
    "--deposits": {"help": "processed deposits to read in place of the workspace's"},
    "--transactions": {
        "help": "processed transactions to read in place of the workspace's"
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "models learn from the rows before this date",
    },
    "--reported-on": {
        "type": date.fromisoformat,
        "help": "the date of the report to restate",
    },
    "--span": {
        "type": BlockRange.parse,
        "help": "blocks FIRST-LAST, overriding the dates",
    },
    "--first": {
        "type": date.fromisoformat,
        "help": "the first date to look up blocks for",
    },
    "--last": {
        "type": date.fromisoformat,
        "help": "the last date to look up blocks for",
    },
    "--marts": {
        "action": "store_true",
        "help": "load the four marts in place of the two tables",
    },
    "--database": {
        "help": "a database of the catalog in which the marts are listed as tables"
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '10 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most landed files that one batch takes",
    },
}


@dataclass(frozen=True)
class Call:
    """The session, arguments, settings and workspace for one command invocation."""

    spark: SparkSession
    args: argparse.Namespace
    settings: Settings
    out: Workspace

    @property
    def data(self) -> Dataset:
        """The input tables from the `data` argument, defaulting to the workspace's tables."""
        return Dataset(self.spark, self.args.data or self.out.folder)


Command = Callable[[Call], int | None]
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with arguments from `_ARGUMENTS`."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_exit_code(report: DataFrame, passed_column: str) -> int:
    _show_rows(report)
    return 0 if report.filter(~report[passed_column]).isEmpty() else CHECK_FAILED


@command("data")
def run_all(call: Call) -> None:
    """Run the full pipeline from landed pages to tested marts, resuming an interrupted run."""
    run.run_all(call.data, call.out, call.settings)


@command("logs", "transactions", "--database")
def run_nightly(call: Call) -> None:
    """Merge two new extracts into the warehouse and update the marts, resuming if interrupted."""
    nightly.run_nightly(call.args.logs, call.args.transactions, call.out, call.settings)
    if call.args.database:
        publish.register_marts_in_catalog(
            call.spark, call.out.marts, call.args.database
        )
    _show_rows(call.out.table(nightly.CHANGED_BRIDGERS).read())


@command("data")
def extract_logs(call: Call) -> None:
    """Write the raw log files from the landed log pages."""
    extract.extract_logs(call.data, call.out, call.settings)


@command("--raw")
def process_logs(call: Call) -> None:
    """Decode raw logs into the processed deposit files."""
    transform.process_logs(call.args.raw or call.out.raw_logs, call.out)


@command("--raw", "--deposits")
def validate_logs(call: Call) -> int:
    """Reconcile processed deposits with the raw logs."""
    raw_path = call.args.raw or call.out.raw_logs
    processed_path = call.args.deposits or call.out.processed_deposits
    return _get_exit_code(
        run.validate_logs(raw_path, processed_path, call.out), "suite_passed"
    )


@command("data", "--deposits")
def extract_transactions(call: Call) -> None:
    """Write the raw transaction files for all wallets that have bridged."""
    deposits_path = call.args.deposits or call.out.processed_deposits
    deposits = extracts.DEPOSITS.read(deposits_path, call.out)
    extract.extract_transactions(call.data, deposits, call.out, call.settings)


@command("path")
def recover_transactions(call: Call) -> None:
    """Write the raw transaction files from the recoverable rows of corrupt CSV files."""
    _show_rows(
        transform.recover_transactions(call.args.path, call.out)
        .groupBy(LINE_STATE_COLUMN)
        .count()
    )


@command("--raw")
def process_transactions(call: Call) -> None:
    """Deduplicate and cast raw transactions, then write the processed transaction files."""
    transform.process_transactions(call.args.raw or call.out.raw_transactions, call.out)


@command("--raw", "--transactions")
def validate_transactions(call: Call) -> int:
    """Reconcile processed transactions with the raw extract."""
    raw_path = call.args.raw or call.out.raw_transactions
    processed_path = call.args.transactions or call.out.processed_transactions
    return _get_exit_code(
        run.validate_transactions(raw_path, processed_path, call.out), "suite_passed"
    )


@command("--deposits", "--transactions")
def load(call: Call) -> None:
    """Replace both warehouse tables with the processed files."""
    deposits_path = call.args.deposits or call.out.processed_deposits
    transactions_path = call.args.transactions or call.out.processed_transactions
    _show_rows(run.load(deposits_path, transactions_path, call.out))


@command("path")
def append(call: Call) -> None:
    """Append a folder of processed transaction files, loading each file atomically."""
    export_batch = exports.export_batch_from_folder(call.spark, call.args.path)
    _show_rows(
        call.out.report("appended_files", loads.append_files(export_batch, call.out))
    )


@command("path")
def merge_deposits(call: Call) -> None:
    """Merge a new extract of raw logs into the deposit table."""
    decoded = decode_logs(extracts.RAW_LOGS.read(call.args.path, call.out)).stored()
    call.out.set_aside("merged_raw_logs", decoded.rejected)
    _show_rows(
        merges.merge_deposits(decoded.accepted, call.out)
        .groupBy(merges.ACTION_COLUMN)
        .count()
    )


@command("path")
def merge_transactions(call: Call) -> None:
    """Merge a new extract of raw transactions into the transaction table."""
    normalized = normalize(
        extracts.RAW_TRANSACTIONS.read(call.args.path, call.out)
    ).stored()
    call.out.set_aside("merged_raw_transactions", normalized.rejected)
    _show_rows(
        merges.merge_transactions(normalized.accepted, call.out)
        .groupBy(merges.ACTION_COLUMN)
        .count()
    )


@command("initial_before", "--data")
def refresh_monthly(call: Call) -> None:
    """Incrementally refresh the monthly activity table with new loads."""
    table = call.out.monthly_activity
    refresh.refresh_monthly(call.data.transactions, table, call.args.initial_before)


@command()
def status(call: Call) -> None:
    """Show whether each warehouse table exists and its row count."""
    _show_rows(loads.status(call.out))


@command("wallets")
def lookup(call: Call) -> None:
    """Fetch the deposits and transactions of the given wallets from the warehouse."""
    entries = ledger.build_ledger(
        call.out.deposits.read(), call.out.transactions.read(), call.settings
    )
    _show_rows(
        call.out.report(
            "wallet_lookup", ledger.filter_by_senders(entries, call.args.wallets)
        )
    )


@command()
def superseded(call: Call) -> None:
    """List the warehouse folders that contain only old versions or failed loads."""
    for table in (call.out.deposits, call.out.transactions, call.out.monthly_activity):
        for folder in table.superseded() if table.exists() else ():
            print(folder)


@command("path")
def seed(call: Call) -> None:
    """Load the product milestones from a manually maintained CSV file."""
    _show_rows(
        call.out.milestones.replace(
            milestones.read_milestones(call.spark, call.args.path)
        )
    )


@command("--data")
def export_csv(call: Call) -> None:
    """Export the transaction table as CSV files."""
    loads.export_transactions(call.data.transactions, call.out)


@command("--data", "--marts")
def export_jdbc(call: Call) -> None:
    """Load both tables into the database configured by spark.bridgelens.jdbc.url."""
    database = Database.configured(call.spark)
    if call.args.marts:
        tables = publish.read_marts(call.spark, call.out.marts)
    else:
        tables = {
            name: call.data.table(name) for name in ("bridge_deposits", "wallet_txs")
        }
    for name, df in tables.items():
        index_column = next(
            (column for column in ("tx_hash", "user_address") if column in df.columns),
            None,
        )
        log.info(
            "%s: %d rows loaded", name, database.load(df, name, indexed_by=index_column)
        )


@command("--data", "--database")
def build_marts(call: Call) -> None:
    """Publish the four marts."""
    data = call.data
    publish.publish_models(
        data.deposits, data.transactions, call.out.marts, call.settings
    )
    if call.args.database:
        publish.register_marts_in_catalog(
            call.spark, call.out.marts, call.args.database
        )


@command("statement", "--data")
def sql(call: Call) -> None:
    """Run a Spark SQL statement over the six views and the published marts."""
    data = call.data
    publish.open_models(data.deposits, data.transactions, call.out.marts, call.settings)
    _show_rows(call.spark.sql(call.args.statement))


@command("--data")
def check_models(call: Call) -> int:
    """Run the column tests and invariant checks on the views and the published marts."""
    data = call.data
    report = run.check_models(data.deposits, data.transactions, call.out, call.settings)
    return _get_exit_code(report, "passed")


@command("job", "data", "--interval", "--files-per-batch")
def stream(call: Call) -> None:
    """Run a streaming job on new data, resuming from its checkpoint."""
    job = STREAMS[call.args.job](
        call.data, call.out, call.settings, call.args.files_per_batch
    )
    job.start(call.args.interval).awaitTermination()


@command("query", "--data", "--cutoff", "--reported-on", "--span", "--first", "--last")
def query(call: Call) -> None:
    """Run a named query and save its result as a workspace report."""
    query_fn = QUERIES[call.args.query]
    available_args = vars(call.args) | {"settings": call.settings, "out": call.out}
    query_params = inspect.signature(query_fn).parameters
    options = {
        name: available_args[name]
        for name in query_params
        if available_args.get(name) is not None
    }
    _show_rows(
        call.out.report(
            call.args.query, query_fn(call.spark, call.data.folder, **options)
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--out", required=True, help="the workspace folder")
    settings_group = common_parser.add_argument_group("settings")
    for name, arg_type in _SETTING_TYPES.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULTS, name)
        settings_group.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )

    parser = argparse.ArgumentParser(prog="bridgelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bridgelens").setLevel(logging.INFO)
    settings = Settings(**{name: getattr(args, name) for name in _SETTING_TYPES})

    spark = build_session()
    try:
        with scratch_scope(spark):
            return (
                args.command(Call(spark, args, settings, Workspace(spark, args.out)))
                or 0
            )
    except (FileNotFoundError, MissingColumnsError) as error:
        log.error("%s", error)
        return INPUT_MISSING
