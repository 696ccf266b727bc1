"""Streaming jobs that maintain monthly totals and balance sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallybook.books import IncrementalBalanceSheet
from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.operators.statements import spell_months, with_month
from tallybook.operators.validation import get_valid_lines
from tallybook.sources.folders import Folder
from tallybook.sources.stored import VersionedTable
from tallybook.streaming.job import Flow, StreamJob, make_upsert_writer


class MonthlyTotals(StreamJob):
    """Maintains the sum and count of valid lines per ledger, month and subject code. Lines are not deduplicated."""

    def __init__(self, folder: Folder, notation: Notation = DEFAULT_NUMBER_FORMAT):
        super().__init__(folder, notation)
        self.totals = VersionedTable(
            folder / "totals",
            f"ledger_id bigint, month date, subject_code string, amount {notation.sum_type}, line_count bigint, "
            "last_entered_at timestamp",
            ["ledger_id", "month", "subject_code"],
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        updated_totals_df = (
            with_month(get_valid_lines(stream_df, self.notation))
            .groupBy(*self.totals.keys)
            .agg(
                F.sum("amount").alias("amount"),
                count("*").alias("line_count"),
                F.max("entered_at").alias("last_entered_at"),
            )
        )
        return {"totals": (updated_totals_df, make_upsert_writer(self.totals))}

    def result(self) -> DataFrame:
        return spell_months(self.totals.read())


class LiveBalanceSheet(StreamJob):
    """Maintains a running balance sheet of the existing postings plus incoming lines whose number is not yet posted."""

    def __init__(
        self,
        folder: Folder,
        postings: DataFrame,
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        notation.require_room_for(postings)
        super().__init__(folder, notation)
        self.sheet = IncrementalBalanceSheet(folder / "sheet", postings, notation)

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        return {"sheet": (stream_df, self._store)}

    def result(self) -> DataFrame:
        return spell_months(self.sheet.read())

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        # Version 0 holds the opening balance sheet.
        self.sheet.fold(lines_df, batch_id + 1)
