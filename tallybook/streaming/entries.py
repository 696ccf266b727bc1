"""Streaming jobs that track journal entries as their legs are entered."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.numbering import entry_no
from tallybook.functions.periods import MICROS_PER_MINUTE, time_bucket
from tallybook.operators.journal import validate_and_number_lines
from tallybook.operators.rows import TILE_KEY, union_frames, assign_tiles
from tallybook.operators.running import total, with_running_measures
from tallybook.sources.folders import Folder
from tallybook.sources.stored import VersionedTable
from tallybook.streaming.job import Flow, StreamJob
from tallybook.workspace import materialize

ENTRY_KEY = ["ledger_id", "entry_no"]
LEGS_PER_BLOCK = 256


class OpenEntries(StreamJob):
    """Maintains a table of unbalanced entries. Lines must arrive in ``line_id`` order.

    A balanced entry is removed from the table, but its totals stay in state in case a later line reopens it.
    """

    def __init__(self, folder: Folder, notation: Notation = DEFAULT_NUMBER_FORMAT):
        super().__init__(folder, notation)
        schema = (
            f"ledger_id bigint, entry_no bigint, imbalance {notation.sum_type}, line_count bigint, "
            "opened_line_id bigint, opened_at timestamp"
        )
        self.entries = VersionedTable(
            folder / "entries", f"{schema}, was_open boolean", ENTRY_KEY
        )
        self.open = VersionedTable(folder / "open", schema, ENTRY_KEY)

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        return {
            "entries": (
                _select_legs(stream_df, self.notation).drop("subject_code"),
                self._store,
            )
        }

    def result(self) -> DataFrame:
        return self.open.read()

    def _store(self, legs_df: DataFrame, batch_id: int) -> None:
        legs_df = materialize(legs_df, self.folder.spark)
        existing_df = self.entries.read(
            before=batch_id, matching=legs_df.select(*ENTRY_KEY)
        )
        self.entries.upsert(update_entries(existing_df, legs_df), batch_id)
        changed_df = self.entries.written_in(batch_id).filter(
            "was_open OR imbalance != 0"
        )
        self.open.upsert(changed_df, batch_id, remove_if=col("imbalance") == 0)


def update_entries(entries_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    """Merge new legs into the entry state. An entry's opening line is the last one with a zero balance before it.

    Each existing entry is treated as a single line, positioned at its opening line and carrying its full imbalance.
    """
    state_lines_df = entries_df.selectExpr(
        *ENTRY_KEY,
        "opened_line_id AS line_id",
        "opened_at AS entered_at",
        "imbalance AS amount",
        "line_count",
        "imbalance != 0 AS was_open",
    )
    lines_df = union_frames(
        state_lines_df, legs_df.selectExpr("*", "1L AS line_count", "false AS was_open")
    )
    opening_line_id = when(col("entry_sum") == col("amount"), col("line_id"))
    return (
        with_running_measures(
            lines_df,
            ENTRY_KEY,
            ["line_id"],
            {"entry_sum": total("amount")},
            sample_from=legs_df,
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            F.sum("amount").alias("imbalance"),
            F.sum("line_count").alias("line_count"),
            F.max(opening_line_id).alias("opened_line_id"),
            max_by("entered_at", opening_line_id).alias("opened_at"),
            bool_or("was_open").alias("was_open"),
        )
    )


class LegPairs(StreamJob):
    """Appends, exactly once, each credit/debit pair from the same entry entered at most ``within_minutes`` apart."""

    def __init__(
        self,
        folder: Folder,
        within_minutes: int = 60,
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        super().__init__(folder, notation)
        self.reach = within_minutes * MICROS_PER_MINUTE
        self.legs = VersionedTable(
            folder / "legs",
            "ledger_id bigint, entry_no bigint, line_id bigint, entered_at timestamp, subject_code string, "
            f"amount {notation.sum_type}, minute bigint",
        )
        self.pairs = VersionedTable(
            folder / "pairs",
            "credit_line_id bigint, debit_line_id bigint, ledger_id bigint, entry_no bigint, from_code string, "
            f"to_code string, credit_amount {notation.sum_type}, debit_amount {notation.sum_type}",
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        return {
            "pairs": (
                _select_legs(stream_df, self.notation).filter("amount != 0"),
                self._store,
            )
        }

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _store(self, legs_df: DataFrame, batch_id: int) -> None:
        start, end = (
            timestamp_micros(lit(bound).cast("bigint"))
            for bound in self._store_legs(legs_df, batch_id)
        )
        # Data skipping works on ``minute`` but not on Spark's timestamps. Legs stored with a null ``minute`` are still read.
        minute_bounds = (
            time_bucket(bound, MICROS_PER_MINUTE) for bound in (start, end)
        )
        pushdown_filter = col("minute").between(*minute_bounds) | col("minute").isNull()
        existing_df = self.legs.read(before=batch_id).filter(
            pushdown_filter & col("entered_at").between(start, end)
        )
        self.pairs.append(
            find_new_pairs(existing_df, self.legs.written_in(batch_id), self.reach),
            batch_id,
        )

    def _store_legs(
        self, legs_df: DataFrame, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Append a batch's legs unless already committed, and return their join window bounds in epoch microseconds."""
        entered_micros = unix_micros("entered_at")
        bounds = (F.min(entered_micros) - self.reach).alias("start"), (
            F.max(entered_micros) + self.reach
        ).alias("end")
        if batch_id < self.legs.next_version():
            return self.legs.written_in(batch_id).agg(*bounds).first()
        observation = Observation()
        legs_df = legs_df.withColumn(
            "minute", time_bucket("entered_at", MICROS_PER_MINUTE)
        )
        self.legs.append(legs_df.observe(observation, *bounds), batch_id)
        return observation.get["start"], observation.get["end"]


def find_new_pairs(
    existing_df: DataFrame, new_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Return the credit/debit pairs at most ``max_gap_micros`` apart that include at least one new leg.

    Legs are matched only within adjacent time buckets, so the cost scales with the number of pairs even for
    an entry number that is reused all year. Skewed buckets are split into tiles to spread their pairs across tasks.

    Each bucket spans twice the maximum gap. A build-side leg stays in its own bucket (``step`` 0), and a new leg
    probes the two buckets that contain the ends of its join window (``step`` -1 and 1).
    """
    # To avoid duplicates, a pair of two new legs is matched only when its credit is the probe side.
    exploded_steps = explode(expr("if(amount > 0, array(-1, 0, 1), array(-1, 1))"))
    entered_micros = unix_micros("entered_at")
    step = col("step").cast("bigint")
    is_probe = col("seeks")
    bucketed_df = (
        union_frames(
            existing_df.withColumn("step", lit(0)),
            new_df.withColumn("step", exploded_steps),
        )
        .filter("entered_at IS NOT NULL")
        .select(
            *ENTRY_KEY,
            time_bucket(
                timestamp_micros(entered_micros + step * max_gap_micros),
                2 * max_gap_micros,
            ).alias("slot"),
            expr("if(step = 0, amount < 0, amount > 0) AS partner_is_credit"),
            (step != 0).alias("seeks"),
            "line_id",
            "subject_code",
            "amount",
            entered_micros.alias("typed"),
        )
    )
    join_keys = [*ENTRY_KEY, "slot", "partner_is_credit"]
    leg_struct = struct("line_id", "subject_code", "amount", "typed")
    return (
        assign_tiles(
            bucketed_df,
            join_keys,
            is_probe,
            "line_id",
            LEGS_PER_BLOCK,
            count_first=True,
        )
        .groupBy(*join_keys, *TILE_KEY)
        .agg(
            collect_list(when(is_probe, leg_struct)).alias("legs"),
            collect_list(when(~is_probe, leg_struct)).alias("partners"),
        )
        .withColumn("partner", explode("partners"))
        .withColumn("leg", explode("legs"))
        .filter(f"abs(leg.typed - partner.typed) <= {max_gap_micros}")
        .selectExpr(
            *ENTRY_KEY,
            "if(partner_is_credit, partner, leg) AS credit",
            "if(partner_is_credit, leg, partner) AS debit",
        )
        .selectExpr(
            "credit.line_id AS credit_line_id",
            "debit.line_id AS debit_line_id",
            *ENTRY_KEY,
            "credit.subject_code AS from_code",
            "debit.subject_code AS to_code",
            "credit.amount AS credit_amount",
            "debit.amount AS debit_amount",
        )
    )


def _select_legs(lines_df: DataFrame, notation: Notation) -> DataFrame:
    return validate_and_number_lines(lines_df, notation=notation).select(
        "ledger_id",
        entry_no().alias("entry_no"),
        "line_id",
        "entered_at",
        "subject_code",
        "amount",
    )
