"""Detect journal files that fully or partially duplicate an earlier upload.

Comparing every pair of files that share a record would be quadratic for a ledger whose files all contain the same
recurring entry. Instead, each file is first scored against a likely source, its baseline match. Another file can beat
the baseline only if it contains one of the file's rarest records, so only those files are also scored (prefix
filtering). The result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from tallybook.operators.rows import join_lookup, keep_last, union_frames
from tallybook.operators.running import (
    previous_non_null,
    row_number,
    with_running_measures,
)
from tallybook.sources.journals import RAW_FIELDS, parse_text_records
from tallybook.workspace import materialize

_STATUS_EXPR = """
    CASE WHEN record_count = 0 THEN 'empty'
         WHEN earlier_file_id IS NULL THEN 'new'
         WHEN dropped > 0 THEN 'revised'
         WHEN added > 0 THEN 'extended'
         ELSE 'resent' END"""


def compare_with_earlier_uploads(journal_files: DataFrame) -> DataFrame:
    """Match each file to the earlier file in its ledger that shares the most records, and count the changes.

    Ties go to the latest file. Records are equal if all five fields match. Overlap is a multiset
    intersection, so a repeated record counts as many times as it appears in both files.
    """
    digests = materialize(_compute_record_digests(journal_files))
    file_versions = materialize(_versions(digests))
    history_measures = {
        "holders": row_number(),
        "last_holder": previous_non_null("file_id"),
    }
    seen_records = materialize(
        with_running_measures(
            digests, ["record"], ["file_id"], history_measures
        ).filter("last_holder IS NOT NULL")
    )

    baselines = materialize(
        _select_best_match(
            _count_shared_records(
                _find_initial_candidates(seen_records), seen_records, digests
            )
        )
    )
    candidates = materialize(
        _count_shared_records(
            _find_competing_versions(seen_records, baselines, digests, file_versions),
            seen_records,
            digests,
        )
    )
    best_matches = _select_best_match(
        union_frames(baselines, _resolve_latest_copies(candidates, file_versions))
    )
    record_counts = file_versions.selectExpr(
        "file_id AS other_id", "record_count AS other_count"
    )
    return (
        journal_files.select("file_id", "ledger_id")
        .join(file_versions, "file_id", "left")
        .join(join_lookup(best_matches, record_counts, ["other_id"]), "file_id", "left")
        .fillna(0, ["record_count", "other_count", "shared"])
        .selectExpr(
            "file_id",
            "ledger_id",
            "record_count",
            "other_id AS earlier_file_id",
            "record_count - shared AS added",
            "other_count - shared AS dropped",
        )
        .withColumn("status", expr(_STATUS_EXPR))
    )


def _compute_record_digests(journal_files: DataFrame) -> DataFrame:
    """Hash each file's records. Digests include the ledger and occurrence number, so duplicates in a file stay distinct."""
    fields = ["ledger_id", *RAW_FIELDS]
    return (
        parse_text_records(journal_files)
        .groupBy("file_id", *fields)
        .count()
        .withColumn("copy_no", explode(sequence(lit(1), "count")))
        .select(
            "ledger_id",
            "file_id",
            sha2(to_json(struct(*fields, "copy_no")), 256).alias("record"),
        )
    )


def _versions(digests: DataFrame) -> DataFrame:
    """Assign files with identical records the same ``version``, which is the lowest ``file_id`` among them."""
    content_key = ["ledger_id", "record_count", "checksum"]
    checksum = bit_xor(xxhash64("record")).alias("checksum")
    file_checksums = digests.groupBy("ledger_id", "file_id").agg(
        count("*").alias("record_count"), checksum
    )
    versions = file_checksums.groupBy(*content_key).agg(
        F.min("file_id").alias("version"), F.max("file_id").alias("last_copy")
    )
    return join_lookup(file_checksums, versions, content_key).drop(
        "ledger_id", "checksum"
    )


def _find_initial_candidates(seen_records: DataFrame) -> DataFrame:
    """Return up to two candidates per file: where most of its records were last seen, and where its rarest was."""
    best_by_count = max_by("last_holder", struct("votes", "last_holder"))
    best_by_rarity = max_by("last_holder", struct("rarity", "last_holder"))
    return (
        seen_records.groupBy("file_id", "last_holder")
        .agg(count("*").alias("votes"), (-F.min("holders")).alias("rarity"))
        .groupBy("file_id")
        .agg(array_distinct(array(best_by_count, best_by_rarity)).alias("sources"))
        .select("file_id", explode("sources").alias("other_id"))
    )


def _find_competing_versions(
    seen_records: DataFrame,
    baselines: DataFrame,
    digests: DataFrame,
    file_versions: DataFrame,
) -> DataFrame:
    """Find the versions that could beat each file's baseline match (the ``favourite`` column).

    A candidate older than the baseline needs one more shared record. A newer one only needs to tie, but can match
    only records seen since the baseline. Any candidate sharing ``needed`` records must share one outside the
    ``needed - 1`` most frequent, so those are excluded from the join.
    """
    frequency_window = Window.partitionBy("file_id", "is_after").orderBy(
        desc("holders"), "record"
    )
    rare_records = (
        seen_records.join(
            baselines.withColumnRenamed("other_id", "favourite"), "file_id"
        )
        .withColumn("is_after", explode(lit([False, True])))
        .filter("NOT is_after OR last_holder > favourite")
        .withColumns(
            {
                "place": F.row_number().over(frequency_window),
                "needed": expr("shared + if(is_after, 0, 1)"),
            }
        )
        .filter("place >= needed")
    )
    version_records = digests.join(
        file_versions.filter("file_id = version"), "file_id"
    ).select("record", "version", "last_copy")
    in_upload_range = expr(
        "if(is_after, version < file_id AND last_copy > favourite, version < favourite)"
    )
    matches = join_lookup(
        rare_records, version_records, ["record"], "inner", in_upload_range
    )
    return matches.selectExpr("file_id", "version AS other_id").distinct()


def _count_shared_records(
    pairs: DataFrame, seen_records: DataFrame, digests: DataFrame
) -> DataFrame:
    return (
        pairs.join(seen_records, "file_id")
        .join(
            digests.withColumnRenamed("file_id", "other_id"),
            ["other_id", "record"],
            "semi",
        )
        .groupBy("file_id", "other_id")
        .agg(count("*").alias("shared"))
    )


def _resolve_latest_copies(
    candidates: DataFrame, file_versions: DataFrame
) -> DataFrame:
    """Replace each candidate version with its latest copy uploaded before the file (an as-of join)."""
    candidate_versions = candidates.withColumnRenamed("other_id", "version")
    combined = union_frames(
        candidate_versions,
        file_versions.selectExpr("version", "file_id", "file_id AS copy_id"),
    )
    combined = combined.withColumn("is_copy", isnotnull("copy_id"))
    resolved = with_running_measures(
        combined,
        ["version"],
        ["file_id", "is_copy"],
        {"other_id": previous_non_null("copy_id")},
    )
    return resolved.filter("NOT is_copy").select(candidates.columns)


def _select_best_match(scored_pairs: DataFrame) -> DataFrame:
    return keep_last(scored_pairs, ["file_id"], ["shared", "other_id"])
