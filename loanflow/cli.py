"""Reconcile a loan book under IFRS 9, from monthly snapshots to a movement ledger."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.months import month_id, format_month
from loanflow.operators.calendar import Period
from loanflow.plans import financial_years, intake, ledger_run, version_history
from loanflow.plans.audit import run_audit
from loanflow.plans.journal import UnbalancedJournalError
from loanflow.plans.monthly_close import MonthlyClose, OutOfOrderCloseError
from loanflow.plans.release import NameTaken, ReleaseRefused, ReleaseStore
from loanflow.plans.restatement import CorrectedBook, RestatedLedger
from loanflow.queries.catalog import all_queries
from loanflow.reports.ledger_audits import WARNING
from loanflow.schemas import SOURCE_SCHEMAS, SchemaMismatchError, enforce_schema
from loanflow.session import build_session
from loanflow.sources.runs import NoPublishedRunError, RunStore
from loanflow.sources.tables import IncompleteTableError, store
from loanflow.streaming.arrivals import ArrivalMonitor
from loanflow.streaming.category_alerts import CategoryAlerts
from loanflow.streaming.closing_totals import ClosingTotals
from loanflow.streaming.corrections import CurrentCorrections
from loanflow.streaming.file_landing import FileLanding
from loanflow.streaming.job import BUCKETS, MAX_BATCH_BYTES, FolderInUse
from loanflow.streaming.live_ledger import LiveLedger
from loanflow.streaming.write_off_match import WriteOffMatcher

STREAM_JOBS = {
    "file-landing": FileLanding,
    "corrections": CurrentCorrections,
    "closing-totals": ClosingTotals,
    "category-alerts": CategoryAlerts,
    "ledger": LiveLedger,
    "arrivals": ArrivalMonitor,
    "write-off-match": WriteOffMatcher,
}
EXPECTED_ERRORS = (
    FileExistsError,
    FolderInUse,
    IncompleteTableError,
    SchemaMismatchError,
    NameTaken,
    NoPublishedRunError,
    OutOfOrderCloseError,
    OverflowError,
    ReleaseRefused,
    UnbalancedJournalError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message and a non-zero status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"loanflow: {error}") from error


def _run_ledger(args: Namespace) -> None:
    """derive the ledger from a Parquet table of raw snapshots"""
    spark = build_session()
    run = ledger_run.run_ledger(
        spark, args.snapshots, args.output_dir, **_build_ledger_options(spark, args)
    )
    _summarize_run(run, "unreconciled account-months")


def _run_ledger_from_csv(args: Namespace) -> None:
    """derive the ledger from a folder of CSV snapshot files"""
    spark = build_session()
    run = ledger_run.run_ledger_from_files(
        spark,
        args.input_dir,
        args.output_dir,
        args.copies,
        **_build_ledger_options(spark, args),
    )
    _summarize_run(run, "continuity breaks")


def _run_audit(args: Namespace) -> None:
    """run every control on a ledger in Parquet or CSV, and store the findings"""
    audit_df = run_audit(build_session(), args.ledger, args.output_dir)
    counts = dict(sorted(audit_df.groupBy("check_name").sum("findings").collect()))
    for name, count in counts.items():
        print(f"{name}: {count} findings")
    failed_checks = [
        name
        for name in counts
        if counts[name] and (args.fail_on == "any" or name != WARNING)
    ]
    if args.fail_on and failed_checks:
        raise SystemExit(f"loanflow: {args.ledger} fails {', '.join(failed_checks)}")


def _run_release(args: Namespace) -> None:
    """audit a ledger and publish it if it passes; exit with a non-zero status if it is rejected"""
    release = ReleaseStore(build_session(), args.store_dir).offer(
        args.ledger, args.candidate
    )
    print(f"{release.facts['candidate']} is released in {release.folder}")


def _print_current_run(args: Namespace) -> None:
    """print the folder of a job's latest complete run"""
    print(RunStore(build_session(), args.output_dir).current().folder)


def _run_verify(args: Namespace) -> None:
    """read a job's latest complete run, and fail unless it matches its control totals"""
    run = RunStore(build_session(), args.output_dir).current()
    problems = run.verify()
    for name in run.outputs:
        print(f"{name}: {problems.get(name, 'intact')}")
    if problems:
        raise SystemExit(f"loanflow: {run.folder} is damaged")


def _run_history(args: Namespace) -> None:
    """write the ledger's version history per monthly close, from raw snapshots with load times"""
    snapshots_df = _read_source_table(build_session(), args.snapshots, "loan_snapshots")
    print(
        f"{version_history.write_history(snapshots_df, args.output_dir).count()} versions"
    )


def _run_as_known(args: Namespace) -> None:
    """write the ledger as of a given date, using only the stored version history"""
    ledger_df = version_history.read_ledger_as_of(
        build_session(), args.history_dir, args.day
    )
    print(f"{store(ledger_df, f'{args.output_dir}/ledger').count()} entries")


def _run_validate(args: Namespace) -> None:
    """split raw snapshots into valid and quarantined rows, for close, backfill and restate"""
    snapshots_df = build_session().read.parquet(args.snapshots)
    accepted_df, rejected_df, _ = intake.validate_snapshots(
        snapshots_df, args.output_dir, by_month=True
    )
    print(f"{accepted_df.count()} snapshots accepted, {rejected_df.count()} rejected")


def _run_close(args: Namespace) -> None:
    """append a month to the stored ledger from carried-forward account state"""
    spark = build_session()
    monthly_close = MonthlyClose(spark, args.output_dir)
    period = Period(args.month, args.through or args.month)
    monthly_close.close_months(
        intake.read_validated_book(spark, args.validated_dir), period
    )
    print(f"closed through {format_month(monthly_close.last_closed())}")


def _run_backfill(args: Namespace) -> None:
    """write the ledger year by year, skipping the years that are up to date"""
    book_df = intake.read_validated_book(build_session(), args.validated_dir)
    years = range(min(args.years), max(args.years) + 1) if args.years else None
    written_years = financial_years.backfill(
        book_df, args.output_dir, years, redo=args.redo
    )
    print(f"years written: {written_years}")


def _run_restate(args: Namespace) -> None:
    """merge a Parquet table of corrections into the stored book and restate its ledger"""
    spark = build_session()
    corrections_df = _read_source_table(spark, args.corrections, "snapshot_corrections")
    book = CorrectedBook(spark, args.output_dir, args.buckets)
    ledger = RestatedLedger(spark, args.output_dir, args.buckets)
    book.initialise(intake.read_validated_book(spark, args.validated_dir))
    ledger.catch_up(book)
    book.merge(corrections_df)
    ledger.catch_up(book)
    print(f"{ledger.adjustments().count()} adjusting entries in the audit trail")


def _run_stream(args: Namespace) -> None:
    """run a streaming job over the files that land in its input folders"""
    job_class = STREAM_JOBS[args.job]
    if len(args.landing_dirs) != len(job_class.feeds):
        raise SystemExit(
            f"loanflow: give one landing folder each for {', '.join(job_class.feeds)}"
        )
    job_options = {"buckets": args.buckets, "max_batch_bytes": args.max_batch_bytes}
    job = job_class(build_session(), args.output_dir, **job_options)
    job.start(*args.landing_dirs, every=args.every).awaitTermination()


def _run_query(args: Namespace) -> None:
    """run any query over a folder of source tables and write its rows to `result`"""
    query = all_queries()[args.name]
    supported_options = {"output_dir", "buckets"} & set(
        inspect.signature(query).parameters
    )
    options = {name: getattr(args, name) for name in supported_options}
    result_df = store(
        query(build_session(), args.book_dir, **options), f"{args.output_dir}/result"
    )
    print(f"{result_df.count()} rows")


def _list_queries(args: Namespace) -> None:
    """list the available queries and their descriptions"""
    print(
        "\n".join(f"{name:32}{query.__doc__}" for name, query in all_queries().items())
    )


def _read_source_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), SOURCE_SCHEMAS[table], path)


def _build_ledger_options(spark: SparkSession, args: Namespace) -> dict:
    """Build the keyword arguments shared by both ledger commands."""
    units_df = (
        _read_source_table(spark, args.units, "reporting_units") if args.units else None
    )
    return {"carry": list(dict.fromkeys(args.carry)), "units": units_df}


def _summarize_run(run: ledger_run.LedgerRun, findings_label: str) -> None:
    print(f"{run.ledger.count()} entries")
    print(f"{run.rejected.count()} rejected snapshots")
    print(f"{run.findings.count()} {findings_label}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loanflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for path in path_args:
            subparser.add_argument(path)
        return subparser

    def month(text: str) -> int:
        year, month_number = text.split("-")
        return month_id(int(year), int(month_number))

    table_parser = add_command("ledger", _run_ledger, "snapshots", "output_dir")
    csv_parser = add_command(
        "ledger-from-csv", _run_ledger_from_csv, "input_dir", "output_dir"
    )
    csv_parser.add_argument(
        "--copies", type=int, default=1, help="copy the book for a volume run"
    )
    for ledger_parser in (table_parser, csv_parser):
        ledger_parser.add_argument(
            "--carry",
            nargs="+",
            choices=ledger_run.ALLOWED_CARRY_COLUMNS,
            default=[],
            help="further columns",
        )
        ledger_parser.add_argument(
            "--units", help="reporting units, to convert year-to-date write-offs"
        )

    audit_parser = add_command("audit", _run_audit, "ledger", "output_dir")
    audit_parser.add_argument(
        "--fail-on",
        choices=["blocking", "any"],
        help=f"blocking findings are all but {WARNING}",
    )

    release_parser = add_command("release", _run_release, "ledger", "store_dir")
    release_parser.add_argument(
        "--candidate", help="a name for this ledger; by default its digest"
    )
    add_command("current", _print_current_run, "output_dir")
    add_command("verify", _run_verify, "output_dir")

    add_command("history", _run_history, "snapshots", "output_dir")
    as_known_parser = add_command(
        "as-known", _run_as_known, "history_dir", "output_dir"
    )
    as_known_parser.add_argument("day", type=date.fromisoformat, help="YYYY-MM-DD")

    add_command("validate", _run_validate, "snapshots", "output_dir")

    close_parser = add_command("close", _run_close, "validated_dir", "output_dir")
    close_parser.add_argument("month", type=month, help="YYYY-MM")
    close_parser.add_argument(
        "--through", type=month, help="also close the months up to this one"
    )

    backfill_parser = add_command(
        "backfill", _run_backfill, "validated_dir", "output_dir"
    )
    backfill_parser.add_argument(
        "--years", type=int, nargs="+", help="one year, or the first and last"
    )
    backfill_parser.add_argument(
        "--redo", action="store_true", help="replace finished years too"
    )

    restate_parser = add_command(
        "restate", _run_restate, "validated_dir", "corrections", "output_dir"
    )
    restate_parser.add_argument(
        "--buckets", type=int, help="split the tables; fixed by the first run"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "landing_dirs", nargs="+", help="write-off-match: snapshots, approvals"
    )
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--buckets", type=int, default=BUCKETS, help="fixed by the first start"
    )
    stream_parser.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("book_dir")
    query_parser.add_argument("output_dir")
    query_parser.add_argument(
        "--buckets", type=int, default=BUCKETS, help="for the stream queries"
    )

    add_command("list", _list_queries)
    return parser
