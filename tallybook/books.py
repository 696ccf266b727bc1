"""Persistent posting stores and balance sheets, updated incrementally from new journal lines."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.functions.money import get_amount_scale
from tallybook.operators.charts import ACCOUNT_KEY
from tallybook.operators.closing import (
    carried_pivot,
    closed_journal,
    could_be_carryover,
)
from tallybook.operators.journal import (
    POSTING_KEY,
    first_per_number,
    validate_and_number_lines,
)
from tallybook.operators.rows import (
    keep_last,
    build_pushdown_filter,
    split_by_keys,
    union_frames,
)
from tallybook.operators.statements import (
    CLASS_TOTALS,
    MONTH_KEY,
    accumulate,
    with_results,
)
from tallybook.operators.updates import (
    compute_upserts,
    find_matching_postings,
    diff_closed_journals,
    filter_new_or_earlier_lines,
    get_latest_corrections,
    compute_monthly_deltas,
    restate_months,
    diff_sheets,
    unbooked,
    fetch_full_matching_postings,
    with_merge_actions,
)
from tallybook.rules import Rules
from tallybook.sources.folders import Folder
from tallybook.sources.stored import VersionedTable
from tallybook.sources.tables import postings_schema
from tallybook.workspace import materialize


class ChangeSet(NamedTuple):
    """The upserted rows, each with its ``action``, and a superset of the existing rows they replaced."""

    written: DataFrame
    booked: DataFrame


class PostingStore:
    """A versioned postings table that journal lines are merged into. Writes are atomic and cover only affected rows.

    ``line_id`` identifies a row's source line and is null for the opening postings, which are written
    only if the table does not exist yet. A folder must always be opened with the same rules.
    """

    def __init__(
        self, folder: Folder, opening_postings: DataFrame, rules: Rules = Rules()
    ):
        if rules.keep_legs:
            raise ValueError(
                "stored books hold one row per posting number, so they cannot keep all legs"
            )
        rules.notation.require_room_for(opening_postings)
        self.rules = rules
        self.schema = postings_schema(rules.notation)
        self.table = VersionedTable(
            folder, f"{self.schema}, line_id bigint", POSTING_KEY
        )
        self.table.append(
            opening_postings.selectExpr("*", "bigint(NULL) AS line_id"), version=0
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the postings."""
        return self.table.read()

    def merge(self, lines: DataFrame) -> None:
        """Insert lines with a new posting number, leaving existing rows unchanged."""
        earliest_lines = materialize(first_per_number(self._numbered(lines)))
        new_rows = unbooked(earliest_lines, self.read()).selectExpr(
            "*", "string(NULL) AS subject"
        )
        self.table.append(new_rows, self.table.next_version())

    def correct(self, lines: DataFrame) -> DataFrame:
        """Upsert corrections by posting number and return each with its merge action."""
        corrections = materialize(get_latest_corrections(lines, self.rules.notation))
        changes = materialize(
            with_merge_actions(
                corrections, fetch_full_matching_postings(corrections, self.read())
            )
        )
        self.table.upsert(
            changes.filter("action != 'unchanged'"), self.table.next_version()
        )
        return changes.drop("subject")

    def amend(self, lines: DataFrame) -> ChangeSet:
        """Apply ``correct`` and then ``merge`` in a single commit. Lines that change nothing are not written."""
        numbered_lines = self._numbered(lines)
        existing = materialize(
            fetch_full_matching_postings(
                numbered_lines.select(*POSTING_KEY).distinct(), self.read()
            )
        )
        # Hint a sort-merge join: postings are small on disk, so Spark would otherwise broadcast too many rows.
        upserts = materialize(compute_upserts(numbered_lines, existing.hint("merge")))
        if not upserts.isEmpty():
            self.table.upsert(upserts, self.table.next_version())
        return ChangeSet(upserts, existing)

    def _numbered(self, lines: DataFrame) -> DataFrame:
        return validate_and_number_lines(
            lines, self.rules.layout, notation=self.rules.notation
        )


class ClosedJournalStore:
    """A posting store and its closed journal, kept in sync version by version.

    Each table commits atomically, postings first. After an interruption the closed journal is at worst at
    an earlier version, and the next call catches it up. Only changed ledgers are closed again.
    """

    def __init__(
        self, folder: Folder, opening_postings: DataFrame, rules: Rules = Rules()
    ):
        self.rules = rules
        self.books = PostingStore(folder / "books", opening_postings, rules)
        self.closed = VersionedTable(
            folder / "closed", f"{self.books.schema}, is_carryover boolean", POSTING_KEY
        )
        if not self.closed.next_version():
            self.closed.append(rules.closed(self.books.table.read(before=1)), version=0)

    def reclose(self, lines: DataFrame) -> DataFrame:
        """Apply corrections and late-arriving lines, and return the closed journal's inserts, updates and deletes."""
        was_stale = self.closed.next_version() < self.books.table.next_version()
        change_set = self.books.amend(lines)
        pending_versions = range(
            self.closed.next_version(), self.books.table.next_version()
        )
        changes = self._changes(pending_versions, None if was_stale else change_set)
        if pending_versions:
            self.closed.upsert(
                changes, pending_versions[-1], remove_if=col("action") == "deleted"
            )
        return changes.filter("action != 'renamed'").drop("subject")

    def _changes(
        self, pending_versions: range, change_set: ChangeSet | None
    ) -> DataFrame:
        """Diff the closed journal on amended posting numbers and their ledgers' carryover rows; no others can differ.

        For unchanged and new postings, only monthly sums are shuffled. ``change_set`` holds the changes made by the
        pending versions, or is None if they must be reconstructed from storage.
        """
        changed_ledgers = materialize(
            self.books.table.written_in(*pending_versions)
            .select("ledger_id")
            .distinct()
        )
        ledger_filter = build_pushdown_filter(changed_ledgers, "ledger_id")
        snapshot = self.books.table.read(before=pending_versions.start).filter(
            ledger_filter
        )
        upserts, existing = change_set or self._recovered(pending_versions, snapshot)
        is_update = col("action") == "updated"
        may_replace = is_update | could_be_carryover().eqNullSafe(True)
        replacements = materialize(upserts.filter(may_replace))
        replaced = materialize(
            find_matching_postings(
                replacements.filter(is_update).hint("merge"), existing
            )
        )

        pivot = carried_pivot(
            union_frames(snapshot, upserts),
            not self.rules.keep_fractions,
            withdrawn=replaced,
        )
        pivot = materialize(pivot.join(changed_ledgers, "ledger_id", "semi"))
        # Only posting numbers matter here, and a replaced posting's number remains in use.
        new_carryover = self.rules.unbooked(
            self.rules.carryover(pivot), union_frames(snapshot, replacements)
        )

        old_carryover = (
            self.closed.read()
            .filter(ledger_filter & col("is_carryover"))
            .join(changed_ledgers, "ledger_id", "semi")
        )
        old_journal = closed_journal(replaced, old_carryover.drop("is_carryover"))
        inserts = upserts.filter(~may_replace).withColumn("is_carryover", lit(False))
        return union_frames(
            materialize(
                diff_closed_journals(
                    closed_journal(replacements, new_carryover), old_journal
                )
            ),
            diff_closed_journals(inserts, old_journal.limit(0)),
        )

    def _recovered(self, pending_versions: range, snapshot: DataFrame) -> ChangeSet:
        """Reconstruct the net changes of the pending versions relative to the preceding ``snapshot``."""
        upserts = self.books.table.written_in(*pending_versions)
        if len(pending_versions) > 1:
            version_dfs = (
                self.books.table.written_in(v).withColumn("version", lit(v))
                for v in pending_versions
            )
            upserts = materialize(
                keep_last(union_frames(*version_dfs), POSTING_KEY, ["version"]).drop(
                    "version"
                )
            )
        existing = materialize(fetch_full_matching_postings(upserts, snapshot))
        updates, inserts = split_by_keys(upserts, existing, POSTING_KEY)
        changes = union_frames(
            updates.withColumn("action", lit("updated")), inserts
        ).fillna("inserted", "action")
        return ChangeSet(materialize(changes), existing)


class IncrementalBalanceSheet:
    """Running totals per account class over a fixed set of postings plus all lines ingested since.

    Lines are committed first and the sheet is derived from them version by version, so the next call recovers
    from an interruption between the two writes without double counting. A folder must always be opened with the
    same notation.
    """

    def __init__(
        self,
        folder: Folder,
        postings: DataFrame,
        notation: Notation = DEFAULT_NUMBER_FORMAT,
    ):
        notation.require_room_for(postings)
        self.postings, self.notation = postings, notation
        self.lines = VersionedTable(
            folder / "lines",
            "ledger_id bigint, posting_no bigint, line_id bigint, posting_date date, subject_code string, "
            f"amount {notation.sum_type}",
            POSTING_KEY,
        )
        totals_ddl = ", ".join(f"{name} {notation.sum_type}" for name in CLASS_TOTALS)
        self.months = VersionedTable(
            folder / "months",
            f"ledger_id bigint, month date, posting_count bigint, {totals_ddl}",
            MONTH_KEY,
        )
        self.months.append(
            accumulate(compute_monthly_deltas(postings), CLASS_TOTALS), version=0
        )

    def read(self) -> DataFrame:
        """Return the six running totals per ledger and month."""
        return with_results(self.months.read().drop("posting_count"))

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Ingest the lines and return the new or restated months."""
        old_sheet = self.months.read()
        self.fold(lines, max(self.lines.next_version(), 1))
        return diff_sheets(self.months.read(), old_sheet)

    def fold(self, lines: DataFrame, version: int) -> None:
        """Ingest the earliest line per unbooked posting number, retracting any later line that arrived first."""
        numbered_lines = validate_and_number_lines(lines, notation=self.notation)
        # The lines may be a micro-batch, so read them back in the session of the tables they are joined with.
        earliest_lines = materialize(
            first_per_number(numbered_lines).drop("remarks"), self.lines.folder.spark
        )
        existing_lines = self.lines.read(
            before=version, matching=earliest_lines.select(*POSTING_KEY)
        )
        base_postings = self.postings.filter(
            build_pushdown_filter(earliest_lines, "ledger_id")
        )
        self.lines.upsert(
            filter_new_or_earlier_lines(
                unbooked(earliest_lines, base_postings), existing_lines
            ),
            version,
        )
        for pending_version in range(self.months.next_version(), version + 1):
            self._restate(pending_version)

    def _restate(self, version: int) -> None:
        added = self.lines.written_in(version)
        retracted = self.lines.read(before=version, matching=added.select(*POSTING_KEY))
        affected_months = self.months.read(
            before=version, matching=added.select("ledger_id")
        )
        restated = restate_months(
            affected_months, compute_monthly_deltas(added, retracted)
        )
        self.months.upsert(restated, version, remove_if=col("posting_count") == 0)


class CompactedPostingStore:
    """A posting store that compacts old postings into one opening row per account, counted in ``replaced``."""

    def __init__(self, folder: Folder, opening_postings: DataFrame):
        schema = postings_schema(Notation(get_amount_scale(opening_postings)))
        self.books = VersionedTable(folder / "books", f"{schema}, replaced bigint")
        self.archive = VersionedTable(folder / "archive", schema)
        self.books.append(
            opening_postings.selectExpr("*", "bigint(NULL) AS replaced"), version=0
        )

    def condense(self, cutoff_date: date) -> None:
        """Archive postings before the cutoff. The books are replaced atomically, only after the archive reconciles."""
        postings = self.books.read()
        is_old = col("posting_date") < cutoff_date
        to_archive = postings.filter(is_old & isnull("replaced")).join(
            self.archive.read(), POSTING_KEY, "anti"
        )
        self.archive.append(to_archive, self.archive.next_version())

        agg_exprs = F.sum("amount").alias("amount"), F.sum(
            coalesce("replaced", lit(1))
        ).alias("replaced")
        opening_rows = postings.filter(is_old).groupBy(*ACCOUNT_KEY).agg(*agg_exprs)
        compacted = union_frames(
            postings.filter(~is_old),
            opening_rows.withColumn("posting_date", lit(cutoff_date - timedelta(1))),
        )
        negated_totals = compacted.filter("replaced > 0").selectExpr(
            *ACCOUNT_KEY, "-amount amount", "-replaced replaced"
        )
        differences = (
            union_frames(self.archive.read(), negated_totals)
            .groupBy(*ACCOUNT_KEY)
            .agg(*agg_exprs)
        )
        if not differences.filter("amount != 0 OR replaced != 0").isEmpty():
            raise ValueError(
                f"{self.archive.folder.path} does not match the opening rows for {cutoff_date}"
            )
        self.books.replace(compacted)
