"""Working storage that outlives executors, kept in the folder named by ``spark.checkpoint.dir``."""

import io
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallybook.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "brief_scratch", default=None
)
_ship_lock = Lock()
_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all nodes. Only a local session may fall back to a temporary directory."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallybook-"))
        path = context.getCheckpointDir()
        _log.warning(
            "%s is not set, so this local session's checkpoint folder is now %s",
            SHARED_FOLDER_SETTING,
            path,
        )
    return Folder(spark, path) / "tallybook"


def resolve_job_folder(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> Folder:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new folder on shared storage."""
    if out_dir:
        return Folder(spark, out_dir)
    folder = get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    _log.warning("%s was given no out_dir and writes to %s", job_name, folder.path)
    return folder


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back with ``spark``.

    This truncates the lineage, survives executor loss, enables column pruning downstream and gives
    the optimizer accurate size statistics. By default, the table is kept until the application ends.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(
        df, _temp_scratch_folder.get() or get_shared_folder(spark).new_scratch(), spark
    )


def _write_and_read_back(
    df: DataFrame, scratch_dir: Folder, spark: SparkSession
) -> DataFrame:
    table_dir = scratch_dir / uuid.uuid4().hex
    df.write.parquet(table_dir.path)
    return spark.read.schema(df.schema).parquet(table_dir.path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the given aggregates in the same pass, e.g. for a loop's stopping condition."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def checkpoint_preserving_order(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves its partitioning and row order."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.path)
    return df.checkpoint()


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Intended for long-running applications."""
    with get_shared_folder(spark).brief_scratch() as scratch_dir:
        token = _temp_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _temp_scratch_folder.reset(token)


def materialize_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result. Intermediate results are deleted once the next step ends."""
    spark = df.sparkSession
    shared_dir = get_shared_folder(spark)
    with ExitStack() as cleanup_stack:
        previous_cleanup = ExitStack()
        for step_no, step in enumerate(steps, 1):
            current_cleanup = cleanup_stack.enter_context(ExitStack())
            scratch_dir = (
                shared_dir.new_scratch()
                if step_no == len(steps)
                else current_cleanup.enter_context(shared_dir.brief_scratch())
            )
            with previous_cleanup, discarding_scratch(spark):
                df = _write_and_read_back(step(df), scratch_dir, spark)
            previous_cleanup = current_cleanup
    return df


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as it ends, instead of waiting for garbage collection.

    Intended for a chain of expensive steps that each ``materialize`` their result, so no shuffle output is reused.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package() -> None:
    """Make the library importable on executors that do not have it installed. It is sent once per application."""
    with _ship_lock:
        _add_package_zip(SparkSession.active().sparkContext)


@cache
def _add_package_zip(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # The package was imported from an archive submitted with the application.
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    scratch_dir = get_shared_folder(SparkSession.active()).new_scratch()
    context.addPyFile(
        scratch_dir.write_file(f"tallybook-{uuid.uuid4().hex}.zip", buffer.getvalue())
    )
