"""Versioned Parquet tables with atomic commits."""

import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tallybook.operators.rows import keep_last, build_pushdown_filter
from tallybook.sources.folders import Folder

_APPEND = "append"
_UPSERT = "upsert"
_SNAPSHOT = "snapshot"

# Maximum rows per Parquet page, which sets the granularity of data skipping.
PAGE_ROWS = 2000


class _Changeset(NamedTuple):
    """The changes in one version or, for a snapshot, the compacted changes from ``since`` through ``version``."""

    version: int
    kind: str
    since: int
    folder: Folder


class VersionedTable:
    """A merge-on-read table with one subfolder per numbered version, containing only the changed rows.

    A version is committed once it is marked done, so a job that fails midway leaves the table unchanged.
    Writing an already committed version is a no-op, which makes micro-batch replays idempotent.
    Files are never overwritten or deleted, and a table supports only one writer at a time.

    Rows are sorted by key within each file, so a read for a few ledgers skips most of the data.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str] = (),
        upserts_per_snapshot: int = 20,
    ):
        self.folder = folder
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self.keys = list(keys)
        self.upserts_per_snapshot = upserts_per_snapshot

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((changeset.version + 1 for changeset in self._parts()), default=0)

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows. If the table has keys, the caller must ensure the rows' keys are not already present."""
        if version >= self.next_version():
            self._write(df, version, _APPEND)

    def upsert(
        self, df: DataFrame, version: int, remove_if: Column | None = None
    ) -> None:
        """Insert or replace one row per key. Rows matching ``remove_if`` delete their key instead."""
        if version >= self.next_version():
            self._write(df, version, _UPSERT, remove_if)
            if (
                sum(changeset.kind == _UPSERT for changeset in self._live_parts())
                >= self.upserts_per_snapshot
            ):
                self._sum_up(version)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's entire content by committing a new snapshot version."""
        self._write(df, self.next_version(), _SNAPSHOT)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before version ``before``.

        ``matching`` contains values for the leading key columns. A filter on the first key is pushed down to the
        scan, and a semi join on all of them runs before versions are merged, so a small update neither reads nor
        shuffles the whole table.
        """
        return (
            self._merged(self._live_parts(before), matching)
            .filter("NOT _removed")
            .select(*self.columns)
        )

    def written_in(self, *versions: int) -> DataFrame:
        """Return the rows inserted or updated by the given versions."""
        changesets = [
            changeset
            for changeset in self._parts()
            if changeset.version in versions and changeset.kind != _SNAPSHOT
        ]
        return self._scan(changesets).filter("NOT _removed").select(*self.columns)

    def _merged(
        self, changesets: list[_Changeset], matching: DataFrame | None = None
    ) -> DataFrame:
        base_changesets = changesets[:1] + list(
            takewhile(lambda changeset: changeset.kind == _APPEND, changesets[1:])
        )
        if changesets and matching is not None:
            keys_df = matching.distinct()
            matched_df = (
                self._scan(changesets)
                .filter(build_pushdown_filter(matching, self.keys[0]))
                .join(keys_df, keys_df.columns, "semi")
            )
            return (
                matched_df
                if len(base_changesets) == len(changesets)
                else self._current(matched_df, base_changesets[-1].version)
            )
        base_df = self._scan(base_changesets)
        if len(base_changesets) == len(changesets):
            return base_df
        changes_df = keep_last(
            self._scan(changesets[len(base_changesets) :]), self.keys, ["_version"]
        )
        return base_df.join(changes_df, self.keys, "left_anti").unionByName(changes_df)

    def _current(self, df: DataFrame, base_version: int) -> DataFrame:
        """Return the latest change for each key, plus the base rows that no change supersedes.

        Uses a window because joining base rows to changes would put three copies of the upstream lookup,
        including all its sorts, in one task.
        """
        latest_first_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        return (
            df.withColumns(
                {
                    "_age": row_number().over(latest_first_window),
                    "_last": F.max("_version").over(latest_first_window),
                }
            )
            .filter(
                f"_age = 1 OR if({has_null_key}, _version, _last) <= {base_version}"
            )
            .drop("_age", "_last")
        )

    def _sum_up(self, version: int) -> None:
        """Compact the newest changesets into a snapshot.

        An older changeset is included only once the later ones total at least half its size.
        """
        changesets = self._live_parts()
        sizes = [changeset.folder.size() for changeset in changesets]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= 2 * sum(sizes[index + 1 :])
            ),
            len(changesets) - 1,
        )
        if start_index:
            compacted_df = keep_last(
                self._scan(changesets[start_index:]), self.keys, ["_version"]
            )
        else:
            compacted_df = self._merged(changesets).filter("NOT _removed")
        self._write(
            compacted_df,
            version,
            _SNAPSHOT,
            col("_removed"),
            changesets[start_index].since,
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        remove_if: Column | None = None,
        since: int = 0,
    ) -> None:
        is_tombstone = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        metadata_columns = lit(version).cast("bigint").alias(
            "_version"
        ), is_tombstone.alias("_removed")
        df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._fields),
            *metadata_columns,
        )
        suffix = f"-{since}" if since else ""
        target = self.folder / f"{version:08d}-{kind}-{uuid.uuid4().hex}{suffix}"
        sorted_df = df.sortWithinPartitions(*self.keys) if self.keys else df
        sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            target.path
        )
        target.mark_done()

    def _parts(self) -> list[_Changeset]:
        """Return the committed changesets in version order. A snapshot sorts after the last version it compacts."""
        changesets = []
        for name in self.folder.done_names():
            version, kind, _, *suffix = name.split("-")
            since = next(iter(suffix), 0) if kind == _SNAPSHOT else version
            changesets.append(
                _Changeset(int(version), kind, int(since), self.folder / name)
            )
        return sorted(
            changesets,
            key=lambda changeset: (changeset.version, changeset.kind == _SNAPSHOT),
        )

    def _live_parts(self, before: int | None = None) -> list[_Changeset]:
        """Return the changesets that have not been superseded by a snapshot."""
        live_changesets: list[_Changeset] = []
        for changeset in takewhile(
            lambda changeset: before is None or changeset.version < before,
            self._parts(),
        ):
            while live_changesets and live_changesets[-1].version >= changeset.since:
                live_changesets.pop()
            live_changesets.append(changeset)
        return live_changesets

    def _scan(self, changesets: Sequence[_Changeset]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.schema}, _version bigint, _removed boolean"
        )
        df = reader.parquet(*(changeset.folder.path for changeset in changesets))
        return df if changesets else df.limit(0)
