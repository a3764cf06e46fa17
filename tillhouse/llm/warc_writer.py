"""Write pages as WARC 1.1 archives with deduplicated payloads.

Records are built with Spark expressions and written by the text sink, so Spark's commit protocol
applies: a failed or duplicate task attempt leaves no orphaned files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import bind, deduplicate_by_id, staged
from tillhouse.operators.joins import broadcast_if_small, lookup

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to `output_dir`, which must not exist.

    The payload is the UTF-8 encoded HTML, and the id is written to the `Page-ID` header. Among
    pages sharing a payload of at least `min_revisit_bytes`, the one with the largest id becomes a
    response record and the rest become revisit records that refer to it. Each output file is a
    complete uncompressed archive.

    Null HTML becomes an empty payload, a null or empty URL becomes `urn:page:<id>`, and whitespace
    in a URL is percent-encoded. Rows with a null id are dropped, and for duplicate ids the row with
    the greatest `html` is kept. Other columns are ignored. Empty input produces an empty archive.
    """
    columns = F.col("page_id").cast("long"), *(
        F.col(x).cast("string") for x in ("url", "html")
    )
    pages = deduplicate_by_id(pages.select(*columns), "page_id", "html").fillna(
        "", ["url", "html"]
    )
    revisits = staged(_find_revisits(pages, min_revisit_bytes))
    enriched_pages = pages.join(broadcast_if_small(revisits), "page_id", "left")

    http_header = _join_header_lines(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _format_header_field("Content-Length", F.octet_length("html")),
    )
    block = F.concat(
        http_header, F.when(F.col("response_id").isNull(), F.col("html")).otherwise("")
    )
    enriched_pages = bind(enriched_pages, sha1=F.sha1("html"), block=block)
    records = enriched_pages.select(
        F.concat(_format_record_header(captured_at), "block")
    )
    records.write.text(output_dir, compression="none", lineSep=2 * CRLF)


def base32(hex_digest: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base 32, five bytes at a time."""
    groups = [
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*(F.lpad(x, 8, "0") for x in groups)), SPARK_DIGITS, BASE32_DIGITS
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each `page_id` with a duplicate payload to the `response_id` of the page that stores it.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted.
    """
    eligible_pages = pages.filter(F.octet_length("html") >= min_bytes)
    digests = staged(
        eligible_pages.select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    )
    duplicate_digests = staged(groups.filter("pages > 1").drop("pages"))
    duplicate_pages = lookup(
        digests, duplicate_digests, "digest", spread_by="page_id", how="inner"
    )
    return duplicate_pages.filter("page_id != response_id").select(
        "page_id", "response_id"
    )


def _format_record_header(captured_at: str) -> Column:
    is_revisit = F.col("response_id").isNotNull()
    uri = F.coalesce(
        F.nullif("url", F.lit("")), F.concat(F.lit("urn:page:"), "page_id")
    )
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return _join_header_lines(
        F.lit("WARC/1.1"),
        _format_header_field(
            "WARC-Type", F.when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_field("WARC-Record-ID", _record_id("page_id", captured_at)),
        _format_header_field("WARC-Date", F.lit(captured_at)),
        _format_header_field("WARC-Target-URI", uri),
        _format_header_field(
            "WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))
        ),
        _format_header_field("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _format_header_field("WARC-Refers-To", _record_id("response_id", captured_at)),
        _format_header_field("Page-ID", F.col("page_id")),
        F.lit("Content-Type: application/http; msgtype=response"),
        _format_header_field("Content-Length", F.octet_length("block")),
    )


def _record_id(id_column: str, captured_at: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat(F.lit(f"{captured_at} "), F.col(id_column).cast("string")))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_header_field(name: str, value: Column) -> Column:
    """Format a header line, or return null if the value is null."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _join_header_lines(*lines: Column) -> Column:
    """Join the non-null lines and append the blank line that terminates a header."""
    return F.concat_ws(CRLF, *lines, F.lit(CRLF))
