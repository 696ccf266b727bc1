"""Base class for streaming jobs, and helpers to backfill them from a static table."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallybook.functions.fields import DEFAULT_NUMBER_FORMAT, Notation
from tallybook.sources.folders import Folder
from tallybook.sources.stored import VersionedTable
from tallybook.workspace import discarding_scratch

BatchWriter = Callable[[DataFrame, int], None]
Flow = tuple[DataFrame, BatchWriter]


class ChangedTableError(ValueError):
    """Raised when already ingested source rows were updated or deleted, or rows were inserted in the ingested range."""


class StreamJob(ABC):
    """Base class for a streaming job that stores all its tables and checkpoints in one folder.

    Each micro-batch is written as the table version matching its batch ID. Spark replays an unfinished
    batch with the same ID and rows, so a restart neither loses nor duplicates data. No watermarks
    are used, so late data is never dropped.

    ``notation`` defines which amounts and codes are valid and how money is stored. It cannot change for a given folder.
    """

    def __init__(self, folder: Folder, notation: Notation = DEFAULT_NUMBER_FORMAT):
        if not (folder / "notation").claim(
            f"decimals-{notation.decimals}{'-any-codes' * notation.any_codes}"
        ):
            raise ValueError(f"{folder.path} holds a job with another notation")
        self.folder, self.notation = folder, notation

    @abstractmethod
    def flows(self, stream_df: DataFrame) -> dict[str, Flow]:
        """Map each flow name to a stream derived from ``stream_df`` and the function that writes its micro-batches."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, **trigger_options: Any
    ) -> list[StreamingQuery]:
        """Start or resume the job with the given trigger, such as ``processingTime="1 minute"``."""
        return [
            flow_df.writeStream.outputMode("update")
            .foreachBatch(partial(self._store_batch, write_batch))
            .option("checkpointLocation", (self.folder / "checkpoints" / name).path)
            .trigger(**trigger_options)
            .start()
            for name, (flow_df, write_batch) in self.flows(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _store_batch(
        self, write_batch: BatchWriter, batch_df: DataFrame, batch_id: int
    ) -> None:
        with discarding_scratch(self.folder.spark):
            write_batch(batch_df, batch_id)


def make_upsert_writer(table: VersionedTable) -> BatchWriter:
    """Return a batch writer that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_version():
            table.upsert(updates_df, batch_id)
        else:
            # Spark only commits aggregation state when the rows are consumed, so a replayed batch must still be evaluated.
            updates_df.write.format("noop").mode("append").save()

    return upsert_batch


def read_parquet_stream(
    landing_dir: Folder, schema: StructType | str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in a folder or its subfolders."""
    landing_dir.create()
    reader = landing_dir.spark.readStream.schema(schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir.path)


def backfill(
    job: StreamJob, source_df: DataFrame, order_col: str, batches: int = 3
) -> DataFrame:
    """Replay a static table through a job in ascending ranges of ``order_col`` and return the job's result.

    The job stops after each batch and resumes from its checkpoint. An interrupted backfill resumes
    where it stopped, and a later run processes only the rows appended since. Any other change to
    the source table raises ``ChangedTableError``.
    """
    landing_dir = job.folder / "landing"
    staging_dir = job.folder / "waiting"
    stream_df = read_parquet_stream(landing_dir, source_df.schema)

    def process_staged_partitions() -> None:
        for run_id in staging_dir.done_names():
            for name in (staging_dir / run_id).names():
                if name.startswith("delivery="):
                    (staging_dir / run_id / name).move_to(
                        landing_dir / name.replace("delivery=", f"{run_id}-")
                    )
                    job.catch_up(stream_df)

    if landing_dir.names():
        job.catch_up(stream_df)
    process_staged_partitions()
    _write_range_partitions(
        _filter_pending_rows(source_df, order_col, landing_dir),
        order_col,
        batches,
        staging_dir / uuid.uuid4().hex,
    )
    process_staged_partitions()
    return job.result()


def _filter_pending_rows(
    source_df: DataFrame, order_col: str, landing_dir: Folder
) -> DataFrame:
    if not landing_dir.names():
        return source_df
    landed_df = (
        landing_dir.spark.read.schema(source_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir.path)
    )
    checksum = F.sum(xxhash64(*source_df.columns).cast("decimal(19,0)"))
    high_water_mark, landed_checksum = landed_df.agg(F.max(order_col), checksum).first()
    if (
        source_df.filter(col(order_col) <= high_water_mark).agg(checksum).first()[0]
        != landed_checksum
    ):
        raise ChangedTableError(
            f"the rows up to {order_col} {high_water_mark} differ from those in {landing_dir.path}; start afresh"
        )
    return source_df.filter(col(order_col) > high_water_mark)


def _write_range_partitions(
    df: DataFrame, order_col: str, num_partitions: int, output_dir: Folder
) -> None:
    """Write ``df`` as range partitions of similar size, whose folder names sort in ``order_col`` order."""
    bounds = df.approxQuantile(
        order_col, [i / num_partitions for i in range(num_partitions)], 0.01
    )[1:]
    partition_id = sum(
        ((col(order_col) > int(bound)).cast("int") for bound in bounds), lit(0)
    )
    df.withColumn("delivery", format_string("%06d", partition_id)).write.parquet(
        output_dir.path, partitionBy="delivery"
    )
    output_dir.mark_done()
