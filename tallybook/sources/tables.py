"""Input tables and their declared schemas. Each is a Parquet file or folder named ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.fields import Notation


class Table(NamedTuple):
    """An input table, always read with its declared schema rather than schema inference."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read a table of uploaded files, repartitioning so that parsing uses every core.

        These tables compress so well that one input split can take minutes to parse. A table that
        already has enough partitions is not repartitioned.
        """
        files_df = self.read(spark, data_dir)
        parallelism = spark.sparkContext.defaultParallelism
        return (
            files_df
            if files_df.rdd.getNumPartitions() >= parallelism
            else files_df.repartition(parallelism, "file_id")
        )


_UPLOAD_SCHEMA = "file_id bigint, ledger_id bigint, uploaded_at timestamp"

# One row per ledger, with the parent ledger it is consolidated into, its category scheme and its kind.
LEDGERS = Table(
    "ledgers", "ledger_id bigint, parent_id bigint, scheme_id bigint, kind string"
)

# Raw journal lines as entered, one per leg of an entry. line_id increases in input order.
JOURNAL_LINES = Table(
    "journal_lines",
    "line_id bigint, ledger_id bigint, entered_at timestamp, entry_date string, given_no string, "
    "subject_code string, amount string, remarks string",
)

# The posted journal, keyed by (ledger_id, posting_no). "Subject" means account throughout.
POSTINGS = Table(
    "postings",
    "ledger_id bigint, posting_no bigint, posting_date date, subject_code string, amount bigint, "
    "remarks string, subject string",
)

# Uploaded files, one per row. file_id increases in upload order.
JOURNAL_FILES = Table("journal_files", f"{_UPLOAD_SCHEMA}, csv_text string")
CHART_FILES = Table("chart_files", f"{_UPLOAD_SCHEMA}, json_text string")
PIVOT_FILES = Table("pivot_files", f"{_UPLOAD_SCHEMA}, csv_text string")
SHEET_FILES = Table("sheet_files", f"{_UPLOAD_SCHEMA}, csv_text string")

# Nested charts of accounts shared across ledgers.
CATEGORY_FILES = Table("category_files", "scheme_id bigint, json_text string")

ALL_TABLES = (
    LEDGERS,
    JOURNAL_LINES,
    POSTINGS,
    JOURNAL_FILES,
    CHART_FILES,
    PIVOT_FILES,
    SHEET_FILES,
    CATEGORY_FILES,
)


def postings_schema(notation: Notation) -> str:
    """Return the ``POSTINGS`` schema with ``amount`` typed as the number format's ``sum_type``."""
    return POSTINGS.schema.replace("amount bigint", f"amount {notation.sum_type}")
