"""Closing cycle: build the processed journal, balance sheet and closed journal from journal CSV and chart JSON."""

import hashlib
from collections.abc import Callable
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, bit_xor, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from tallybook.operators import charts, closing, statements
from tallybook.operators.journal import PROCESSED_COLUMNS
from tallybook.operators.rows import union_frames
from tallybook.operators.statements import MONTH_KEY, SHEET_TOTALS
from tallybook.operators.validation import get_rejected_lines
from tallybook.outputs import export_journal, export_sheet, report_chart_gaps
from tallybook.rules import Rules
from tallybook.sources.exports import read_csv, write_table
from tallybook.sources.folders import Folder
from tallybook.sources.journals import parse_text_records
from tallybook.sources.staging import staged
from tallybook.workspace import materialize, run_concurrently, get_shared_folder

# Row counts for the summary, computed in the same pass over the processed journal as the balance sheet.
_ROW_COUNT_CONDITIONS = {"processed_rows": "true", "unnamed_rows": "subject IS NULL"}


class Inputs(NamedTuple):
    """The uploaded journal and chart files. If set, ``records`` is used instead of parsing the journal text."""

    journal_files: DataFrame
    chart_files: DataFrame
    records: DataFrame | None = None
    is_table: bool = (
        False  # the records need no parsing, so materializing them would not make reads cheaper
    )

    @classmethod
    def typed(cls, lines: DataFrame, chart_files: DataFrame) -> "Inputs":
        """Build inputs from a table of raw lines instead of files, treating each line as a separate upload."""
        uploads = lines.selectExpr(
            "line_id AS file_id", "ledger_id", "entered_at AS uploaded_at"
        )
        return cls(uploads, chart_files, lines, is_table=True)

    def journal_records(self) -> DataFrame:
        return (
            parse_text_records(self.journal_files)
            if self.records is None
            else self.records
        )

    def fingerprint(self) -> int | None:
        """Hash the file identifiers and upload timestamps without reading file contents."""
        files = union_frames(
            self.journal_files.withColumn("is_journal", lit(True)), self.chart_files
        )
        return files.agg(
            bit_xor(xxhash64("is_journal", "file_id", "ledger_id", "uploaded_at"))
        ).first()[0]


class Outputs(NamedTuple):
    """Output folders for the three CSV exports and for the quarantine and chart reports."""

    processed: Folder
    sheet: Folder
    closed: Folder
    reports: Folder

    @classmethod
    def under(cls, folder: Folder) -> "Outputs":
        """Return outputs located in subfolders of ``folder``."""
        return cls(*(folder / name for name in cls._fields))


class _StageResult(NamedTuple):
    """A stage's persisted table, with its row count if it was written by the current run."""

    rows: DataFrame
    row_count: int | None = None


class DifferentRunError(ValueError):
    """Raised when a checkpoint folder belongs to a run with different files, rules or outputs."""


class ClosingCycle:
    """A single run of the closing cycle.

    Each stage checkpoints its table as Parquet in the ``progress`` folder, where each table and export is
    marked done on completion. Passing the same folder again resumes an interrupted run.
    Without one, every run starts from scratch and replaces the three exports together once all are complete.
    """

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        rules: Rules = Rules(),
        progress: Folder | None = None,
    ):
        self.spark = inputs.journal_files.sparkSession
        self.inputs = inputs
        self.outputs = outputs
        self.rules = rules
        self.progress = progress or get_shared_folder(self.spark).new_scratch()
        self._is_resumable = progress is not None
        self._sheet_schema: StructType | None = None
        if progress:
            self._claim_progress()

    def process(self) -> None:
        """Run the first stage only: persist and export the processed journal."""
        self._export_processed(self._processed, self.outputs)

    def run(self) -> None:
        """Run all stages. Each export is written while the next stage is being computed."""
        if self._is_resumable:
            self._run_into(self.outputs)
        else:
            with staged(
                self.outputs.processed, self.outputs.sheet, self.outputs.closed
            ) as staging_folders:
                self._run_into(Outputs(*staging_folders, self.outputs.reports))

    @property
    def processed(self) -> DataFrame:
        """The processed journal."""
        return self._processed.rows

    @cached_property
    def _processed(self) -> _StageResult:
        return self._table("processed", self._store_processed)

    @cached_property
    def sheet(self) -> DataFrame:
        """The balance sheet, one row per ledger and month."""
        return self._counted_sheet.drop(*_ROW_COUNT_CONDITIONS)

    @cached_property
    def _counted_sheet(self) -> DataFrame:
        count_conditions = {
            name: expr(condition) for name, condition in _ROW_COUNT_CONDITIONS.items()
        }
        return self._table(
            "sheet",
            partial(_write_stage, self.rules.sheet(self.processed, **count_conditions)),
        ).rows

    @property
    def carried(self) -> DataFrame:
        """The carryover rows added to the processed journal to form the closed journal."""
        return self._carried.rows

    @cached_property
    def _carried(self) -> _StageResult:
        new_carryover = self.rules.unbooked(
            self.rules.carryover(self.sheet), self.processed
        )
        return self._table("carried", partial(_write_stage, new_carryover))

    @property
    def closed(self) -> DataFrame:
        """The closed journal."""
        return closing.closed_journal(self.processed, self.carried)

    def read_closed(self) -> DataFrame:
        """Read the closed journal exported by ``run``."""
        return read_csv(self.outputs.closed, self.closed.schema)

    def read_sheet(self) -> DataFrame:
        """Read the balance sheet exported by ``run``, with one column per account code."""
        if self._sheet_schema is None:
            codes = statements.collect_pivot_codes(self.sheet, self.rules.notation)
            self._sheet_schema = statements.to_wide_format(self.sheet, codes).schema
        return read_csv(self.outputs.sheet, self._sheet_schema)

    def reconciliation(self) -> DataFrame:
        """Compare the exported sheet's cells with the exported journal's exact sums to show truncation differences."""
        return closing.reconciled_cells(
            self.read_sheet(), self.read_closed(), statements.ledger_codes(self.sheet)
        )

    def summary(self) -> DataFrame:
        """Return row counts, running totals and carryover totals per ledger and month."""
        carryover_totals = self.carried.groupBy(
            "ledger_id", add_months("posting_date", -1).alias("month")
        ).agg(count("*").alias("carried_rows"), F.sum("amount").alias("carried_amount"))
        return (
            self._counted_sheet.select(
                *MONTH_KEY, *_ROW_COUNT_CONDITIONS, *SHEET_TOTALS
            )
            .join(carryover_totals, MONTH_KEY, "left")
            .fillna(0, ["carried_rows", "carried_amount"])
            .transform(statements.spell_months)
        )

    def _store_processed(self, folder: Folder) -> _StageResult:
        lines = self.inputs.journal_records()
        records, latest_charts = run_concurrently(
            self.spark,
            lambda: lines if self.inputs.is_table else materialize(lines),
            lambda: materialize(charts.parse_latest_charts(self.inputs.chart_files)),
        )
        postings = self.rules.processed(records, latest_charts)
        journal, _ = run_concurrently(
            self.spark,
            lambda: _write_stage(postings.select(*PROCESSED_COLUMNS), folder),
            lambda: write_table(
                get_rejected_lines(records, self.rules.notation),
                self.outputs.reports / "quarantine",
            ),
        )
        report_chart_gaps(journal.rows, latest_charts, self.outputs.reports)
        return journal

    def _run_into(self, outputs: Outputs) -> None:
        export_task = partial(self._export_processed, self._processed, outputs)
        run_concurrently(self.spark, export_task, partial(self._balance, outputs))

    def _balance(self, outputs: Outputs) -> None:
        export_task = partial(self._export_sheet, self.sheet, outputs)
        run_concurrently(self.spark, export_task, partial(self._export_closed, outputs))

    def _export_processed(self, journal: _StageResult, outputs: Outputs) -> None:
        self._once(
            "processed_export",
            lambda _: export_journal(
                journal.rows, outputs.processed, journal.row_count
            ),
        )

    def _export_sheet(self, sheet: DataFrame, outputs: Outputs) -> None:
        self._sheet_schema = self._once(
            "sheet_export",
            lambda _: export_sheet(sheet, outputs.sheet, self.rules.notation),
        )

    def _export_closed(self, outputs: Outputs) -> None:
        counts = self._processed.row_count, self._carried.row_count
        row_count = None if None in counts else sum(counts)
        self._once(
            "closed_export",
            lambda _: export_journal(self.closed, outputs.closed, row_count),
        )

    def _once(self, step: str, action: Callable[[Folder], Any]) -> Any:
        """Run the action and return its result, or return None if the step is already marked done."""
        folder = self.progress / step
        if folder.is_done():
            return None
        result = action(folder)
        folder.mark_done()
        return result

    def _table(
        self, step: str, write_fn: Callable[[Folder], _StageResult]
    ) -> _StageResult:
        return self._once(step, write_fn) or _StageResult(
            self.spark.read.parquet((self.progress / step).path)
        )

    def _claim_progress(self) -> None:
        """Bind the checkpoint folder to these inputs, rules and outputs so a different run cannot reuse its stages."""
        output_paths = [folder.path.rstrip("/") for folder in self.outputs]
        run_hash = hashlib.sha256(
            f"{self.inputs.fingerprint()} {self.rules} {output_paths}".encode()
        ).hexdigest()
        if not (self.progress / "inputs").claim(run_hash):
            raise DifferentRunError(
                f"{self.progress.path} holds a run with other files, rules or outputs"
            )


def run_closing_cycle(
    lines: DataFrame, chart_files: DataFrame, folder: Folder, rules: Rules = Rules()
) -> DataFrame:
    """Run the cycle on a table of raw lines, overwrite the exports in ``folder`` and return the reconciliation."""
    cycle = ClosingCycle(Inputs.typed(lines, chart_files), Outputs.under(folder), rules)
    cycle.run()
    return cycle.reconciliation()


def _write_stage(rows: DataFrame, folder: Folder) -> _StageResult:
    observation = Observation()
    table = write_table(rows.observe(observation, count("*").alias("rows")), folder)
    return _StageResult(table, observation.get["rows"])
