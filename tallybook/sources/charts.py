"""Parsers for JSON charts of accounts.

A flat chart is ``{"name": {"id": "100", "description": "..."}}``. A nested chart, which groups codes
into categories, is ``{"category": {"100": {"name": "..."}}}``. A file is readable if it contains exactly
one well-formed JSON object. Members with an unexpected structure are skipped without affecting the rest.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, posexplode, posexplode_outer

from tallybook.functions.json_text import members, parse_object, extract_string_fields


def parse_chart_members(chart_files_df: DataFrame) -> DataFrame:
    """Explode flat charts into one row per JSON member, keeping the file metadata columns.

    ``subject_code`` is null for members that are not accounts. A file with no members yields one row
    with a null ``member_no``, so a single parse supports both lookups and ``is_readable`` reports.
    """
    file_columns = [name for name in chart_files_df.columns if name != "json_text"]
    exploded_members = posexplode_outer(
        extract_string_fields(col("members"), "id", "description")
    )
    return (
        chart_files_df.select(*file_columns, parse_object("json_text").alias("members"))
        .withColumn("is_readable", col("members").isNotNull())
        .select(*file_columns, "is_readable", exploded_members.alias("place", "member"))
        .selectExpr(
            *file_columns,
            "is_readable",
            "place + 1 AS member_no",
            "member.id AS subject_code",
            "member.key AS subject",
            "member.description",
        )
    )


def filter_chart_accounts(members_df: DataFrame) -> DataFrame:
    """Filter ``parse_chart_members`` output to accounts: members whose value is an object with a string ``id``."""
    accounts_df = members_df.filter("subject_code IS NOT NULL")
    return accounts_df.select(
        "file_id", "member_no", "ledger_id", "subject_code", "subject", "description"
    )


def parse_category_accounts(category_files_df: DataFrame) -> DataFrame:
    """Return one row per nested chart, category and named code. ``is_first`` flags a code's first category."""
    categories_df = category_files_df.select(
        "scheme_id", posexplode(parse_object("json_text")).alias("place", "member")
    ).selectExpr(
        "scheme_id",
        "place + 1 AS category_no",
        "member.name AS category",
        "member.value AS codes",
    )
    exploded_codes = inline(extract_string_fields(members(col("codes")), "name")).alias(
        "subject_code", "subject"
    )
    accounts_df = categories_df.select("*", exploded_codes).filter(
        "subject IS NOT NULL"
    )
    first_category_no = F.min("category_no").over(
        Window.partitionBy("scheme_id", "subject_code")
    )
    return accounts_df.select(
        "scheme_id",
        "category_no",
        "subject_code",
        "category",
        "subject",
        (col("category_no") == first_category_no).alias("is_first"),
    )
