"""Command-line interface: close the books from files, end to end or by stage, or run any job on stored tables."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallybook import plans, stages
from tallybook.book_reports import BOOK_REPORTS, SharedNumbersError
from tallybook.cycle import ClosingCycle, DifferentRunError, Inputs, Outputs
from tallybook.functions.accounts import BROAD, NARROW
from tallybook.functions.fields import MAX_DECIMALS, Notation
from tallybook.functions.numbering import Layout
from tallybook.ledger_files import publish_books
from tallybook.operators.journal_checks import FaultyJournalError, require_sound
from tallybook.rules import Rules
from tallybook.session import build_session
from tallybook.sources import files
from tallybook.sources.exports import write_csv, write_table
from tallybook.sources.folders import Folder
from tallybook.sources.staging import NoSuchVersionError, restore, list_common_versions
from tallybook.streaming.job import ChangedTableError
from tallybook.workspace import resolve_job_folder, materialize

REPORTS = ("quarantine", "unknown_codes", "unreadable_charts")

_RULE_FLAGS = {
    "keep-legs": "drop only true repeats, not rows that share a number",
    "natural-signs": "total income and debt as positive figures",
    "carry-balances": "carry running balances, not monthly movements",
    "narrow": "total only the accounts 100, 200, 400 and 500",
    "sign-first": "number a day's credits before its debits",
    "keep-fractions": "keep decimals in the sheet and the carryover rows too",
    "any-codes": "accept account codes of any length, and order them as numbers",
}
_JOURNAL_HELP = "a journal CSV file, or a folder of them"
_PROCESSED_HELP = "a processed journal in CSV, such as OUT/processed"
_USER_ERRORS = (
    AnalysisException,
    ChangedTableError,
    DifferentRunError,
    FaultyJournalError,
    FileExistsError,
    NoSuchVersionError,
    SharedNumbersError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except _USER_ERRORS as error:
        print(f"tallybook: {error}", file=sys.stderr)
        return 1
    return 0


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``tallybook.plans`` modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.ispkg
    )
    return {
        name: job
        for module in (
            import_module(f"{plans.__name__}.{module_name}")
            for module_name in module_names
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybook", description="Double-entry bookkeeping on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, rule_flags: Iterable[str] = (), **inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(
            command=handler, **{flag.replace("-", "_"): False for flag in _RULE_FLAGS}
        )
        for option, help_text in {**inputs, "out": "the folder to write to"}.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        for flag in rule_flags:
            subparser.add_argument(
                f"--{flag}", action="store_true", help=_RULE_FLAGS[flag]
            )
        return subparser

    close_cmd = add_command(
        "close",
        _close,
        _RULE_FLAGS,
        journal=_JOURNAL_HELP,
        chart="a chart in JSON, or a folder",
    )
    for output in Outputs._fields:
        close_cmd.add_argument(
            f"--{output}", help=f"another folder to use instead of OUT/{output}"
        )
    close_cmd.add_argument(
        "--progress",
        help="a folder that records finished stages; give it again to resume",
    )
    close_cmd.add_argument(
        "--split-bytes",
        type=int,
        help="how much of a large journal file one task reads",
    )
    close_cmd.add_argument(
        "--ledger-files",
        help="a folder in which to give every ledger its own three files as well",
    )

    carryover_flags = ["carry-balances", "sign-first", "keep-fractions", "any-codes"]
    sheet_cmd = add_command(
        "sheet",
        _sheet,
        ["natural-signs", "narrow", *carryover_flags],
        processed=_PROCESSED_HELP,
    )
    sheet_cmd.add_argument(
        "--carryover", help="a folder to write the carryover rows to"
    )
    close_months_cmd = add_command(
        "close-months",
        _close_months,
        ["keep-legs", *carryover_flags],
        processed=_PROCESSED_HELP,
    )
    close_months_cmd.add_argument(
        "--carryover", help="saved carryover rows to use instead of the journal's own"
    )
    publish_cmd = add_command(
        "publish", _publish, _RULE_FLAGS, processed=_PROCESSED_HELP
    )
    report_cmd = add_command("report", _report, processed=_PROCESSED_HELP)
    report_cmd.add_argument(
        "name",
        choices=BOOK_REPORTS,
        metavar="name",
        help=f"one of {', '.join(BOOK_REPORTS)}",
    )
    for subparser in (close_cmd, sheet_cmd, close_months_cmd, publish_cmd, report_cmd):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="stop on invalid lines or unbalanced entries",
        )
        subparser.add_argument(
            "--faults", help="the folder in which --strict lists every fault"
        )

    total_cmd = add_command(
        "total-pivot",
        _total_pivot,
        ["narrow"],
        pivot="a month-by-account table in CSV, or a folder",
    )
    carry_cmd = add_command(
        "carry-sheet",
        _carry_sheet,
        sheet="a balance sheet in CSV, or a folder such as OUT/sheet",
    )
    for subparser in (total_cmd, carry_cmd):
        subparser.add_argument(
            "--places",
            action="store_true",
            help="say which file and row each result comes from",
        )
    for subparser in (
        close_cmd,
        sheet_cmd,
        close_months_cmd,
        publish_cmd,
        report_cmd,
        total_cmd,
        carry_cmd,
    ):
        subparser.add_argument(
            "--decimals",
            type=int,
            default=0,
            choices=range(MAX_DECIMALS + 1),
            help="the places that amounts may have",
        )
    add_command(
        "categorize", _categorize, journal=_JOURNAL_HELP, chart="a nested chart in JSON"
    )

    versions_cmd = subparsers.add_parser(
        "versions", help=inspect.getdoc(_list_versions)
    )
    versions_cmd.set_defaults(command=_list_versions)
    restore_cmd = subparsers.add_parser("restore", help=inspect.getdoc(_restore))
    restore_cmd.set_defaults(command=_restore)
    restore_cmd.add_argument(
        "--version",
        help="a name that 'tallybook versions' lists; by default the latest",
    )
    for subparser in (versions_cmd, restore_cmd):
        subparser.add_argument(
            "exports", nargs="+", help="export folders that belong together"
        )

    run_cmd = subparsers.add_parser(
        "run", help="Run one job on a folder of Parquet tables."
    )
    run_cmd.set_defaults(command=_run)
    run_cmd.add_argument(
        "job",
        choices=available_jobs(),
        metavar="job",
        help="a name that 'tallybook jobs' lists",
    )
    run_cmd.add_argument("--data", required=True, help="the folder of input tables")
    run_cmd.add_argument(
        "--out",
        required=True,
        help="the folder for result/ and whatever else the job stores",
    )

    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(
        command=_list_jobs
    )
    return parser


def _rules_from_args(arguments: argparse.Namespace) -> Rules:
    return Rules(
        layout=Layout.SIGN_FIRST if arguments.sign_first else Layout.SIGN_LAST,
        prefixes=NARROW if arguments.narrow else BROAD,
        keep_legs=arguments.keep_legs,
        natural_signs=arguments.natural_signs,
        carry_balances=arguments.carry_balances,
        keep_fractions=arguments.keep_fractions,
        notation=Notation(arguments.decimals, arguments.any_codes),
    )


def _close(arguments: argparse.Namespace) -> None:
    """Process journal files, build the balance sheet and close the months."""
    spark = build_session()
    rules = _rules_from_args(arguments)
    inputs = Inputs(
        files.read_uploads(spark, arguments.journal, "csv_text"),
        files.read_uploads(spark, arguments.chart, "json_text"),
        files.read_journal(spark, arguments.journal, split_bytes=arguments.split_bytes),
    )
    if arguments.strict:
        with _export_faults_on_error(arguments):
            require_sound(inputs.journal_records(), rules.keep_legs, rules.notation)
    output_overrides = {
        name: Folder(spark, path)
        for name in Outputs._fields
        if (path := getattr(arguments, name))
    }
    outputs = Outputs.under(Folder(spark, arguments.out))._replace(**output_overrides)
    checkpoint_folder = (
        Folder(spark, arguments.progress) if arguments.progress else None
    )
    cycle = ClosingCycle(inputs, outputs, rules, checkpoint_folder)
    cycle.run()
    if arguments.ledger_files:
        publish_books(cycle.processed, Folder(spark, arguments.ledger_files), rules)
    cycle.summary().orderBy("ledger_id", "year_month").show()
    for report in (outputs.reports / name for name in REPORTS):
        print(f"{spark.read.parquet(report.path).count()} rows in {report.path}")


@contextmanager
def _export_faults_on_error(arguments: argparse.Namespace) -> Iterator[None]:
    try:
        yield
    except FaultyJournalError as error:
        folder = resolve_job_folder(
            error.faults.sparkSession, "faults", arguments.faults
        )
        write_csv(error.faults, folder, ["ledger_id", "entry_no"])
        raise FaultyJournalError(
            f"{error}\nall are listed in {folder.path}", error.faults
        ) from None


def _sheet(arguments: argparse.Namespace) -> None:
    """Build the balance sheet of a processed journal."""
    folders = _to_folders(arguments.processed, arguments.out, arguments.carryover)
    with _export_faults_on_error(arguments):
        stages.sheet_stage(*folders, _rules_from_args(arguments), arguments.strict)


def _close_months(arguments: argparse.Namespace) -> None:
    """Add the carryover rows to a processed journal."""
    folders = _to_folders(arguments.processed, arguments.out, arguments.carryover)
    with _export_faults_on_error(arguments):
        stages.closing_stage(*folders, _rules_from_args(arguments), arguments.strict)


def _publish(arguments: argparse.Namespace) -> None:
    """Write journal.csv, sheet.csv and closed.csv for each ledger in a processed journal."""
    folders = _to_folders(arguments.processed, arguments.out)
    with _export_faults_on_error(arguments):
        stages.publishing_stage(
            *folders, _rules_from_args(arguments), arguments.strict
        ).orderBy("ledger_id", "file_name").show()


def _report(arguments: argparse.Namespace) -> None:
    """Build an accounting or audit report from a processed journal."""
    folders = _to_folders(arguments.processed, arguments.out)
    with _export_faults_on_error(arguments):
        stages.report_stage(
            *folders, arguments.name, _rules_from_args(arguments), arguments.strict
        ).show()


def _total_pivot(arguments: argparse.Namespace) -> None:
    """Compute the six running totals of a saved month-by-account table."""
    rules = _rules_from_args(arguments)
    stages.pivot_stage(
        *_to_folders(arguments.pivot, arguments.out),
        rules.prefixes,
        arguments.places,
        rules.notation,
    )


def _carry_sheet(arguments: argparse.Namespace) -> None:
    """Build carryover rows from a saved balance sheet."""
    stages.carryover_stage(
        *_to_folders(arguments.sheet, arguments.out),
        arguments.places,
        _rules_from_args(arguments).notation,
    )


def _categorize(arguments: argparse.Namespace) -> None:
    """Add the category and account name from a nested chart to every journal line."""
    records = materialize(files.read_journal(build_session(), arguments.journal))
    stages.category_stage(*_to_folders(arguments.chart, arguments.out), records)


def _list_versions(arguments: argparse.Namespace) -> None:
    """List the earlier versions that exports have in common, oldest first."""
    sys.stdout.writelines(
        f"{name}\n" for name in list_common_versions(*_to_folders(*arguments.exports))
    )


def _restore(arguments: argparse.Namespace) -> None:
    """Restore exports to an earlier version, all or nothing."""
    print(
        "restored", restore(*_to_folders(*arguments.exports), version=arguments.version)
    )


def _to_folders(*paths: str | None) -> list[Folder | None]:
    spark = build_session()
    return [Folder(spark, path) if path else None for path in paths]


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session()
    job = available_jobs()[arguments.job]
    options = (
        {"out_dir": arguments.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    write_table(
        job(spark, arguments.data, **options), Folder(spark, arguments.out) / "result"
    ).show()


def _list_jobs(_: argparse.Namespace) -> None:
    jobs = sorted(available_jobs().items())
    sys.stdout.write(
        "".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}\n" for name, job in jobs
        )
    )
