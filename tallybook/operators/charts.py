"""Chart of accounts: name and category lookups, name history and checks against postings.

In this module, ``charts`` holds parsed chart files, deduplicated to one row per file and code.
``subject`` is the first name in file order and ``name_count`` is the number of names for the code.
An extra row with a null code represents a file's non-account JSON members, or the file itself if it
has no members, so every file has at least one row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    datediff,
    expr,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tallybook.functions.money import null_to_zero, sum_where
from tallybook.functions.periods import to_utc_date
from tallybook.operators.rows import join_lookup, keep_first, keep_last
from tallybook.operators.running import previous_non_null, total, with_running_measures
from tallybook.sources.charts import parse_category_accounts, parse_chart_members
from tallybook.workspace import materialize

ACCOUNT_KEY = ["ledger_id", "subject_code"]


def parse_all_charts(chart_files: DataFrame) -> DataFrame:
    """Parse every chart file. Repartitioning by file first avoids shuffling the exploded members."""
    return _index(chart_files.repartition("file_id"))


def parse_latest_charts(chart_files: DataFrame) -> DataFrame:
    """Parse each ledger's latest chart file. Older files are never parsed or used as a fallback."""
    return _index(
        keep_last(
            chart_files.select("ledger_id", "file_id", "json_text"),
            ["ledger_id"],
            ["file_id"],
        )
    )


def account_names(charts: DataFrame) -> DataFrame:
    """Return one row per chart and account code, with the account name."""
    return charts.filter("subject_code IS NOT NULL").select(
        *ACCOUNT_KEY, "subject", "name_count", "file_id"
    )


def unreadable_charts(charts: DataFrame) -> DataFrame:
    """Return the files whose content is null or not exactly one JSON object."""
    return charts.filter("NOT is_readable").select("file_id", "ledger_id")


def attach_subjects(rows: DataFrame, charts: DataFrame) -> DataFrame:
    """Add each row's account name as ``subject``, or null if the code is unmatched. Expects one chart per ledger."""
    return join_lookup(
        rows,
        _account_names_for_join(charts).select(*ACCOUNT_KEY, "subject"),
        ACCOUNT_KEY,
    )


def unknown_accounts(rows: DataFrame, charts: DataFrame) -> DataFrame:
    """Return the rows for which ``attach_subjects`` finds no account name, with the ``cause``."""
    unmatched = attach_subjects(rows, charts).filter("subject IS NULL")
    files = _one_row_per_file(charts).select("ledger_id", "is_readable")
    cause = (
        when(col("is_readable"), "unknown_code")
        .when(~col("is_readable"), "unreadable_chart")
        .otherwise("no_chart")
    )
    return join_lookup(unmatched, files, ["ledger_id"]).select(
        *rows.columns, cause.alias("cause")
    )


def attach_categories(
    rows: DataFrame, ledgers: DataFrame, category_files: DataFrame
) -> DataFrame:
    """Add ``category`` and ``subject`` from the nested chart of each ledger's scheme, defaulting to empty strings."""
    category_lookup = (
        parse_category_accounts(category_files)
        .filter("is_first")
        .drop("category_no", "is_first")
    )
    return (
        join_lookup(rows, ledgers.select("ledger_id", "scheme_id"), ["ledger_id"])
        .transform(join_lookup, category_lookup, ["scheme_id", "subject_code"])
        .fillna("", ["category", "subject"])
        .drop("scheme_id")
    )


def check_chart_quality(chart_files: DataFrame) -> DataFrame:
    """Return one row per chart file, reporting the data quality issues that lookups silently ignore."""
    is_account = col("subject_code").isNotNull()
    counts = {
        "account_count": sum_where(is_account, "name_count"),
        "skipped_members": sum_where(~is_account, "name_count"),
        "repeated_ids": count_if(is_account & (col("name_count") > 1)),
    }
    status = expr("""CASE WHEN is_missing THEN 'missing'
                WHEN NOT is_readable THEN 'unreadable'
                WHEN account_count = 0 THEN 'empty'
                WHEN skipped_members > 0 OR repeated_ids > 0 THEN 'faulty'
                ELSE 'ok' END""")
    latest_file_ids = chart_files.groupBy("ledger_id").agg(
        F.max("file_id").alias("newest_file_id")
    )
    return (
        parse_all_charts(chart_files.selectExpr("*", "json_text IS NULL AS is_missing"))
        .groupBy("file_id", "ledger_id", "is_missing", "is_readable")
        .agg(
            *(
                when(col("is_readable"), count.cast("int")).alias(name)
                for name, count in counts.items()
            )
        )
        .transform(join_lookup, latest_file_ids, ["ledger_id"])
        .withColumns(
            {"status": status, "is_newest": col("file_id") == col("newest_file_id")}
        )
        .select("file_id", "ledger_id", "status", *counts, "is_newest")
    )


def build_name_history(chart_files: DataFrame) -> DataFrame:
    """Build an SCD type 2 history with one row per run of consecutive readable uploads with the same account name."""
    charts = materialize(parse_all_charts(chart_files)).filter("is_readable")
    next_upload = previous_non_null(struct("file_id", "uploaded_at"))
    uploads = _one_row_per_file(charts).withColumn(
        "newest_first", bitwise_not("file_id")
    )
    uploads = with_running_measures(
        uploads, ["ledger_id"], ["newest_first"], {"next_upload": next_upload}
    )
    uploads = uploads.select("file_id", "uploaded_at", "next_upload")
    names = materialize(_account_names_for_join(charts).join(uploads, "file_id"))

    expected = previous_non_null(struct(col("next_upload.file_id"), "subject"))
    is_new_version = ~col("expected").eqNullSafe(struct("file_id", "subject"))
    versions = with_running_measures(
        names,
        ACCOUNT_KEY,
        ["file_id"],
        {"expected": expected},
        {"version_no": total(is_new_version.cast("int"))},
    )
    return versions.groupBy(
        *ACCOUNT_KEY, col("version_no").cast("int").alias("version_no"), "subject"
    ).agg(
        F.min("file_id").alias("first_file_id"),
        min_by("uploaded_at", "file_id").alias("valid_from"),
        max_by("next_upload.uploaded_at", "file_id").alias("valid_to"),
    )


def find_stale_names(postings: DataFrame, chart_files: DataFrame) -> DataFrame:
    """Return postings whose booked account name differs from the chart in effect on the posting date."""
    charts = materialize(parse_all_charts(chart_files)).filter("is_readable")
    ledger_window = Window.partitionBy("ledger_id").orderBy("from_day")
    validity_intervals = (
        _one_row_per_file(charts)
        .groupBy("ledger_id", to_utc_date("uploaded_at").alias("from_day"))
        .agg(F.max("file_id").alias("file_id"))
        .withColumns(
            {
                "file_id": F.max("file_id").over(ledger_window),
                "until_day": lead("from_day").over(ledger_window),
            }
        )
    )
    as_of_condition = expr(
        "posting_date >= from_day AND (until_day IS NULL OR posting_date < until_day)"
    )
    names = _account_names_for_join(charts).selectExpr(
        "file_id", "subject_code", "subject AS new_subject"
    )
    return (
        join_lookup(postings, validity_intervals, ["ledger_id"], where=as_of_condition)
        .transform(join_lookup, names, ["file_id", "subject_code"])
        .filter("NOT subject <=> new_subject")
        .selectExpr(
            "ledger_id",
            "posting_no",
            "subject_code",
            "subject AS old_subject",
            "new_subject",
            "file_id",
        )
    )


def find_dormant_accounts(
    accounts: DataFrame, postings: DataFrame, max_idle_days: int = 180
) -> DataFrame:
    """Return chart accounts never used, or idle for over ``max_idle_days`` as of their ledger's last posting date."""
    activity = (
        postings.groupBy(*ACCOUNT_KEY)
        .agg(F.max("posting_date").alias("last_date"), F.sum("amount").alias("balance"))
        .withColumn(
            "idle_days",
            datediff(
                F.max("last_date").over(Window.partitionBy("ledger_id")), "last_date"
            ),
        )
    )
    status = when(col("last_date").isNull(), "never_used").when(
        col("idle_days") > max_idle_days, "dormant"
    )
    return (
        accounts.join(activity, ACCOUNT_KEY, "left")
        .withColumns({"status": status, "balance": null_to_zero("balance")})
        .filter("status IS NOT NULL")
        .select(*ACCOUNT_KEY, "subject", "status", "last_date", "idle_days", "balance")
    )


def _index(chart_files: DataFrame) -> DataFrame:
    members = parse_chart_members(chart_files).drop("description")
    dedup_keys = [
        name for name in members.columns if name not in ("member_no", "subject")
    ]
    return keep_first(
        members, dedup_keys, ["member_no"], name_count=F.count("member_no").cast("int")
    )


def _account_names_for_join(charts: DataFrame) -> DataFrame:
    """Return ``account_names`` with a shuffle hash join hint to prevent a broadcast.

    Stored names compress to a byte or two each, so Spark's on-disk size estimate would have it broadcast millions.
    """
    return account_names(charts).hint("shuffle_hash")


def _one_row_per_file(charts: DataFrame) -> DataFrame:
    return charts.filter("member_no = 1 OR member_no IS NULL")
