"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from tallybook.llm.lookups import materialize_lookup
from tallybook.llm.tasks import sanitize_text
from tallybook.llm.warc.source import WarcDataSource
from tallybook.operators.rows import join_lookup, union_frames
from tallybook.sources.folders import Folder
from tallybook.workspace import materialize, ship_package

MIN_REVISIT_BYTES = 100
PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REGISTERED_CONF = "spark.tallybook.warcRegistered"


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if not spark.conf.get(_REGISTERED_CONF, None):
        ship_package()
        spark.dataSource.register(WarcDataSource)
        spark.conf.set(_REGISTERED_CONF, "true")


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    headers: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Return one row per WARC record matching ``where``, pushing down predicates on header columns.

    The result is empty if there are no files, and can safely be reused with different downstream filters.
    See the ``source`` module for the schema and options.
    """
    register_warc(spark)
    reader = spark.read.format("warc").options(headers=",".join(headers), **options)
    records = reader.load(Folder(spark, path).arrow_uri()).filter(where)
    # This filter is a pushdown barrier, so every scan of this load is planned with the same predicates.
    return records.filter(spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
    **options,
) -> None:
    """Append WARC files to ``path``, with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the full HTML encoded as UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest page ID is written as a response record and the rest as
    revisit records that refer to it. Null IDs sort last, and all rows tied for the lowest ID are responses.

    A null ID or URL omits the corresponding header, and line breaks in URLs are percent-encoded. Other columns
    are ignored. Empty input creates an empty directory.
    """
    records = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = materialize_lookup(
        records.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1"),
        length("digest"),
    )
    is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(
            f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _record_id("original_id")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    register_warc(pages.sparkSession)
    join_lookup(records, originals, ["digest"]).select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    ).write.format("warc").options(**options).mode("append").save(
        Folder(pages.sparkSession, path).arrow_uri()
    )


def read_page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return one inventory row per record written by ``archive_pages``.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and url. Sizes and SHA-256
    digests are recomputed from the stored payloads. A revisit inherits both from its response, and ``refers_to``
    holds that response's page ID; all three are null if the response is not found under ``path``.
    """

    def read_by_type(record_type: str, **options) -> DataFrame:
        df = read_warc(
            spark, path, col("record_type") == record_type, [PAGE_ID_HEADER], **options
        )
        return df.withColumns(
            {"page_id": col("page_id").cast("bigint"), "url": col("target_uri")}
        )

    payload_stats = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    base_cols = ["page_id", "record_type", "url"]
    responses = materialize(
        read_by_type("response")
        .withColumns(payload_stats)
        .select(*base_cols, "record_id", *payload_stats)
    )
    revisits = materialize(
        read_by_type("revisit", payload=False).select(
            *base_cols, col("refers_to").alias("record_id")
        )
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_stats
    ).distinct()
    return union_frames(
        responses, join_lookup(revisits, originals, ["record_id"])
    ).select("page_id", *payload_stats, "record_type", "refers_to", "url")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest, so a revisit can derive its response's ID."""
    md5_hex = md5(concat_ws(" ", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
