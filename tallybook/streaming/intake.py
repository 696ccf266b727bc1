"""Streaming ingestion of manually entered journal lines and uploaded journal files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.money import null_to_zero
from tallybook.operators.charts import attach_subjects
from tallybook.operators.journal import (
    POSTING_KEY,
    first_per_number,
    validate_and_number_lines,
)
from tallybook.operators.rows import union_frames
from tallybook.operators.updates import filter_new_or_earlier_lines
from tallybook.operators.validation import (
    with_validity_flag,
    get_rejected_lines,
    get_valid_lines,
)
from tallybook.sources.folders import Folder
from tallybook.sources.journals import RAW_FIELDS, parse_text_records
from tallybook.sources.stored import VersionedTable
from tallybook.sources.tables import JOURNAL_LINES, postings_schema
from tallybook.streaming.job import Flow, StreamJob
from tallybook.workspace import materialize, run_concurrently


class JournalProcessing(StreamJob):
    """Maintains the deduplicated journal, keeping the earliest line per posting key even if it arrives last.

    The journal table is the only state: each micro-batch reads the existing rows of the ledgers it affects.
    """

    def __init__(
        self,
        folder: Folder,
        charts: DataFrame,
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        super().__init__(folder, notation)
        self.charts = materialize(charts)
        self.journal = VersionedTable(
            folder / "journal",
            f"{postings_schema(notation)}, line_id bigint",
            POSTING_KEY,
        )
        self.quarantine = VersionedTable(
            folder / "quarantine", f"{JOURNAL_LINES.schema}, reason string"
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        return {
            "journal": (
                validate_and_number_lines(stream_df, notation=self.notation),
                self._store,
            ),
            "quarantine": (
                get_rejected_lines(stream_df, self.notation),
                self.quarantine.append,
            ),
        }

    def result(self) -> DataFrame:
        return self.journal.read()

    def _store(self, numbered_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(first_per_number(numbered_df), self.folder.spark)
        existing_df = self.journal.read(
            before=batch_id, matching=deduped_df.select(*POSTING_KEY)
        )
        self.journal.upsert(
            attach_subjects(
                filter_new_or_earlier_lines(deduped_df, existing_df), self.charts
            ),
            batch_id,
        )


class FileIngestion(StreamJob):
    """Splits each uploaded journal file into valid and quarantined records, and logs every file once."""

    def __init__(self, folder: Folder, notation: Notation = DEFAULT_NUMBER_FORMAT):
        super().__init__(folder, notation)
        key_schema = "file_id bigint, record_no int, ledger_id bigint"
        self.records = VersionedTable(
            folder / "records",
            f"{key_schema}, entry_date string, posting_date date, given_no bigint, subject_code string, "
            f"amount {notation.sum_type}, remarks string",
        )
        raw_schema = ", ".join(f"{name} string" for name in RAW_FIELDS)
        self.quarantine = VersionedTable(
            folder / "quarantine", f"{key_schema}, {raw_schema}, reason string"
        )
        self.log = VersionedTable(
            folder / "log",
            "file_id bigint, ledger_id bigint, valid_records bigint, invalid_records bigint, "
            f"valid_sum {notation.sum_type}, first_date date, last_date date, status string",
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        return {"files": (stream_df, self._store)}

    def result(self) -> DataFrame:
        return self.log.read()

    def _store(self, files_df: DataFrame, batch_id: int) -> None:
        # Rebalance to spread the records of a very large file across many tasks.
        records_df = materialize(parse_text_records(files_df).hint("rebalance"))
        run_concurrently(
            self.folder.spark,
            lambda: self.records.append(
                get_valid_lines(records_df, self.notation), batch_id
            ),
            lambda: self.quarantine.append(
                get_rejected_lines(records_df, self.notation), batch_id
            ),
        )
        self.log.append(
            build_ingestion_log(files_df, records_df, self.notation), batch_id
        )


def build_ingestion_log(
    files_df: DataFrame,
    records_df: DataFrame,
    notation: Notation = DEFAULT_NUMBER_FORMAT,
) -> DataFrame:
    """Return one row per file, even if empty, with its status, record counts, and the sum and date range of valid records."""
    status = expr("""CASE WHEN valid_records + invalid_records = 0 THEN 'empty'
                WHEN valid_records = 0 THEN 'rejected'
                WHEN invalid_records > 0 THEN 'partial'
                ELSE 'clean' END""")
    return (
        union_frames(
            with_validity_flag(records_df, notation),
            files_df.select("file_id", "ledger_id"),
        )
        .groupBy("file_id", "ledger_id")
        .agg(
            count_if("is_valid").alias("valid_records"),
            count_if(~col("is_valid")).alias("invalid_records"),
            null_to_zero(F.sum("amount")).alias("valid_sum"),
            F.min("posting_date").alias("first_date"),
            F.max("posting_date").alias("last_date"),
        )
        .withColumn("status", status)
    )
