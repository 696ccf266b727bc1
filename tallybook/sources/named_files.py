"""Write each ledger's lines to single named files instead of Spark's usual folders of part files.

Lines are range-partitioned and sorted, so a large ledger spans many tasks. Each task writes its portion of a file
as a hidden part file. Once all parts exist, a second stage concatenates each ledger's parts and renames the results
over the previous files. Most files have a single part and are never copied. For the rest, the only work done by a
single task is concatenating and hashing bytes.

Each task attempt writes to unique paths, so failed or duplicate attempts are safe. Tasks access storage through PyArrow.
"""

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    explode,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
)

from tallybook.sources.batches import Runs, map_stretches
from tallybook.sources.folders import Folder, open_store
from tallybook.workspace import materialize

_BUFFER_BYTES = 1 << 20
_FILE_FIELDS = {"ledger_id": pa.int64(), "file_name": pa.string()}
_PART_SCHEMA = pa.schema(_FILE_FIELDS | {"piece": pa.string(), "size": pa.int64()})
_MANIFEST_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {"record_count": pa.int64(), "byte_count": pa.int64(), "sha256": pa.string()}
)


def publish_files(
    lines_df: DataFrame, folder: Folder, ledger_folder: str = "{}"
) -> DataFrame:
    """Write CSV files to one folder per ledger and return a manifest with record_count, byte_count and sha256.

    Each line has a ``ledger_id``, its target ``file_names``, its ``text`` and a sort key, ``place``, which is null
    for a header. Ties are broken by ``text``. Files and ledgers absent from the input are left unchanged.
    The manifest is computed by reading the published files back.
    """
    sorted_df = (
        lines_df.repartitionByRange("ledger_id", "place")
        .withColumn("file_name", explode("file_names"))
        .sortWithinPartitions(*_FILE_FIELDS, "place", "text")
        .select(*_FILE_FIELDS, concat(make_valid_utf8("text"), lit("\n")).alias("text"))
    )
    with folder.brief_scratch("_drafts") as staging_folder:
        parts_df = map_stretches(
            sorted_df,
            list(_FILE_FIELDS),
            partial(_write_part, staging_folder.arrow_uri()),
            _PART_SCHEMA,
        )
        ordered_parts = sort_array(collect_list(struct("task", "piece")))["piece"]
        files_df = (
            materialize(parts_df.withColumn("task", spark_partition_id()))
            # Set the partition count explicitly: AQE would coalesce these few rows into one task, ignoring the file I/O per row.
            .repartition(
                int(folder.spark.conf.get("spark.sql.shuffle.partitions")), "ledger_id"
            )
            .groupBy(*_FILE_FIELDS)
            .agg(ordered_parts.alias("pieces"), F.sum("size").alias("size"))
            .sortWithinPartitions(*_FILE_FIELDS)
        )
        publish_fn = partial(_publish_ledger, folder.arrow_uri(), ledger_folder)
        return materialize(
            map_stretches(files_df, ["ledger_id"], publish_fn, _MANIFEST_SCHEMA)
        )


def _write_part(drafts: str, file: list, runs: Runs) -> Iterator[tuple]:
    fs, root = open_store(drafts)
    part_name = uuid.uuid4().hex
    # Shard by name prefix because some file systems limit the number of entries per directory.
    fs.create_dir(f"{root}/{part_name[:2]}")
    part_path = f"{root}/{part_name[:2]}/{part_name}"
    with fs.open_output_stream(part_path, buffer_size=_BUFFER_BYTES) as stream:
        for batch in runs:
            stream.write(
                pc.binary_join(
                    pa.ListArray.from_arrays([0, len(batch)], batch["text"]), ""
                )[0].as_buffer()
            )
        size = stream.tell()
    yield *file, part_path, size


def _publish_ledger(
    location: str, ledger_folder: str, ledger: list, runs: Runs
) -> Iterator[tuple]:
    fs, root = open_store(location)
    ledger_dir = f"{root}/{ledger_folder.format(*ledger)}"
    files_by_path = {
        f"{ledger_dir}/{file['file_name']}": file
        for batch in runs
        for file in batch.to_pylist()
    }
    staged_paths = {
        target_path: _concat_parts(fs, file["pieces"])
        for target_path, file in files_by_path.items()
    }
    fs.create_dir(ledger_dir)
    for target_path, staged_path in staged_paths.items():
        # A previous task attempt may have already moved the file.
        if fs.get_file_info(staged_path).is_file:
            fs.move(staged_path, target_path)
    for target_path, file in files_by_path.items():
        record_count, size, digest = _compute_file_stats(fs, target_path)
        if size != file["size"]:
            raise OSError(
                f"{target_path} has {size} bytes, but {file['size']} were written"
            )
        yield *ledger, file["file_name"], record_count - 1, size, digest


def _concat_parts(fs: FileSystem, part_paths: list[str]) -> str:
    if len(part_paths) == 1:
        return part_paths[0]
    merged_path = f"{part_paths[0]}-{uuid.uuid4().hex}"
    with fs.open_output_stream(merged_path) as stream:
        stream.writelines(
            block for part_path in part_paths for block in _read_blocks(fs, part_path)
        )
    return merged_path


def _compute_file_stats(fs: FileSystem, path: str) -> tuple[int, int, str]:
    """Return a file's record count (unquoted newlines), size in bytes and SHA-256 digest."""
    record_count = 0
    size = 0
    in_quotes = False
    digest = hashlib.sha256()
    for block in _read_blocks(fs, path):
        byte_values = np.frombuffer(block, np.uint8)
        quoted_mask = np.logical_xor.accumulate(byte_values == ord('"')) ^ in_quotes
        record_count += int(np.count_nonzero((byte_values == ord("\n")) & ~quoted_mask))
        size = size + len(block)
        in_quotes = quoted_mask[-1]
        digest.update(block)
    return record_count, size, digest.hexdigest()


def _read_blocks(fs: FileSystem, path: str) -> Iterator[bytes]:
    with fs.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, _BUFFER_BYTES), b"")
