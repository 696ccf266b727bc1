"""Streaming monitors for journal lines: invalid input, data entry errors per session, and overdrafts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    unix_micros,
    when,
    window,
)

from tallybook.functions.accounts import ASSET, in_class
from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.money import null_to_zero, sum_debits
from tallybook.functions.periods import MICROS_PER_MINUTE, time_bucket
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.rows import union_frames
from tallybook.operators.running import total, with_running_measures
from tallybook.operators.validation import with_validity_flag, get_valid_lines
from tallybook.sources.folders import Folder
from tallybook.sources.stored import VersionedTable
from tallybook.streaming.job import Flow, StreamJob, make_upsert_writer
from tallybook.workspace import materialize, run_concurrently


class IngestionQualityMonitor(StreamJob):
    """Tracks the fraction of invalid lines over UTC-aligned sliding windows on ``entered_at``."""

    def __init__(
        self,
        folder: Folder,
        length: str = "24 hours",
        slide: str = "6 hours",
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        super().__init__(folder, notation)
        self.length, self.slide = length, slide
        self.windows = VersionedTable(
            folder / "windows",
            "window_start timestamp, line_count bigint, invalid_lines bigint, invalid_share double, "
            f"debits {notation.sum_type}",
            ["window_start"],
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        window_updates_df = (
            with_validity_flag(stream_df, self.notation)
            .groupBy(
                window("entered_at", self.length, self.slide)["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("line_count"),
                count_if(~col("is_valid")).alias("invalid_lines"),
                sum_debits().alias("debits"),
            )
            .selectExpr("*", "invalid_lines / line_count AS invalid_share")
        )
        return {"windows": (window_updates_df, make_upsert_writer(self.windows))}

    def result(self) -> DataFrame:
        return self.windows.read()


class TypingSessions(StreamJob):
    """Maintains each ledger's data entry sessions with a control total. A late line may merge two sessions.

    Spark's session windows need a watermark to emit changes, which would drop late lines, so the
    sessions are merged in the output table instead.
    """

    def __init__(
        self,
        folder: Folder,
        max_gap_minutes: int = 30,
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        super().__init__(folder, notation)
        self.max_pause = max_gap_minutes * MICROS_PER_MINUTE
        self.sessions = VersionedTable(
            folder / "sessions",
            "ledger_id bigint, first_at timestamp, last_at timestamp, line_count bigint, invalid_lines bigint, "
            f"imbalance {notation.sum_type}",
            ["ledger_id", "first_at"],
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        lines_df = with_validity_flag(stream_df, self.notation).select(
            "ledger_id", "entered_at", "is_valid", "amount"
        )
        return {"sessions": (lines_df, self._store)}

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        bursts_df = materialize(
            aggregate_typing_bursts(lines_df, self.max_pause), self.folder.spark
        )
        is_merge_candidate = (
            unix_micros("last_at") + self.max_pause
            >= bursts_df.agg(unix_micros(F.min("first_at"))).scalar()
        )
        existing_df = self.sessions.read(
            before=batch_id, matching=bursts_df.select("ledger_id")
        ).filter(is_merge_candidate)
        self.sessions.upsert(
            merge_sessions(existing_df, bursts_df, self.max_pause),
            batch_id,
            remove_if=col("is_absorbed"),
        )


def aggregate_typing_bursts(lines_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Pre-aggregate lines per ledger into time buckets as wide as the maximum session gap.

    Lines in one bucket always share a session. A ledger's row count is then bounded by its time span, not its line count.
    """
    return (
        lines_df.groupBy(
            "ledger_id", time_bucket("entered_at", max_gap_micros).alias("slot")
        )
        .agg(
            F.min("entered_at").alias("first_at"),
            F.max("entered_at").alias("last_at"),
            count("*").alias("line_count"),
            count_if(~col("is_valid")).alias("invalid_lines"),
            null_to_zero(F.sum("amount")).alias("imbalance"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions_df: DataFrame, bursts_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Return the sessions that new bursts create or extend, plus superseded sessions flagged ``is_absorbed``."""
    ledger_window = Window.partitionBy("ledger_id").orderBy("first_at", "is_new")
    gap_micros = unix_micros("first_at") - unix_micros(
        F.max("last_at").over(ledger_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    sum_cols = ["line_count", "invalid_lines", "imbalance"]
    return (
        union_frames(
            sessions_df.withColumn("is_new", lit(False)),
            bursts_df.withColumn("is_new", lit(True)),
        )
        .withColumn("follows_break", gap_micros > max_gap_micros)
        .withColumn("session_no", count_if("follows_break").over(ledger_window))
        .groupBy("ledger_id", "session_no")
        .agg(
            F.min("first_at").alias("start"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
            bool_or("is_new").alias("has_changed"),
            collect_list(when(~col("is_new"), col("first_at"))).alias("old_starts"),
        )
        .filter("has_changed")
        .withColumn("first_at", explode(array_union(array("start"), "old_starts")))
        .selectExpr(
            "ledger_id",
            "first_at",
            "last_at",
            *sum_cols,
            "first_at != start AS is_absorbed",
        )
    )


class OverdraftAlerts(StreamJob):
    """Appends an alert whenever a line takes an asset balance below zero. Lines must arrive in ``line_id`` order."""

    def __init__(
        self,
        folder: Folder,
        postings: DataFrame,
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        notation.require_room_for(postings)
        super().__init__(folder, notation)
        key_schema = "ledger_id bigint, subject_code string"
        money_type = notation.sum_type
        self.alerts = VersionedTable(
            folder / "alerts",
            f"line_id bigint, {key_schema}, balance_before {money_type}, balance_after {money_type}, alert_no int",
        )
        self.accounts = VersionedTable(
            folder / "accounts",
            f"{key_schema}, balance {money_type}, alert_count int",
            ACCOUNT_KEY,
        )
        opening_balances_df = (
            postings.filter(in_class(ASSET))
            .groupBy(*ACCOUNT_KEY)
            .agg(F.sum("amount").alias("balance"))
        )
        self.accounts.append(
            opening_balances_df.withColumn("alert_count", lit(0)), version=0
        )

    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        lines_df = get_valid_lines(
            stream_df.filter(in_class(ASSET)), self.notation
        ).select("line_id", *ACCOUNT_KEY, "amount")
        return {"alerts": (lines_df, self._store)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        # Version 0 holds the opening balances.
        version = batch_id + 1
        lines_df = materialize(lines_df, self.folder.spark)
        accounts_df = self.accounts.read(
            before=version, matching=lines_df.select(*ACCOUNT_KEY)
        )
        running_balances_df = materialize(
            compute_running_balances(accounts_df, lines_df)
        )
        closing_balances_df = running_balances_df.groupBy(*ACCOUNT_KEY).agg(
            max_by("balance_after", "line_id").alias("balance"),
            F.max("alert_no").alias("alert_count"),
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.alerts.append(
                running_balances_df.filter("overdraws"), version
            ),
            lambda: self.accounts.upsert(closing_balances_df, version),
        )


def compute_running_balances(accounts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each line with its account's balance before and after it, and the account's running alert count.

    Each existing account adds a seed row with a null ``line_id``, which sorts first and carries its balance and alert count.
    """
    combined_df = union_frames(
        accounts_df.withColumnRenamed("balance", "amount"), lines_df
    )
    triggers_overdraft = expr("balance_after - amount >= 0 AND balance_after < 0")
    measure_steps = {"balance_after": total("amount")}, {
        "alert_no": total(coalesce("alert_count", triggers_overdraft.cast("int")))
    }
    return (
        with_running_measures(
            combined_df, ACCOUNT_KEY, ["line_id"], *measure_steps, sample_from=lines_df
        )
        .filter("line_id IS NOT NULL")
        .withColumn("overdraws", triggers_overdraft)
        .selectExpr(
            "line_id",
            *ACCOUNT_KEY,
            "balance_after - amount AS balance_before",
            "balance_after",
            "int(alert_no) AS alert_no",
            "overdraws",
        )
    )
