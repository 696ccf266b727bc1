"""Parquet archive of postings, partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.functions.periods import year_month
from tallybook.sources.folders import Folder
from tallybook.sources.tables import POSTINGS


def overwrite_month_partitions(postings_df: DataFrame, archive: Folder) -> None:
    """Write the postings, overwriting only the month partitions present in the input.

    The rebalance hint produces one file for a small month and splits a large month across tasks.
    """
    (
        postings_df.withColumn("year_month", year_month("posting_date"))
        .hint("rebalance", "year_month")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(archive.path, mode="overwrite", partitionBy="year_month")
    )


def read_month_partitions(archive: Folder, *months: str) -> DataFrame:
    """Read archived postings with their ``year_month``, pruning partitions to the given YYYY-MM months, if any."""
    df = archive.spark.read.schema(f"{POSTINGS.schema}, year_month string").parquet(
        archive.path
    )
    return df.filter(col("year_month").isin(*months)) if months else df
