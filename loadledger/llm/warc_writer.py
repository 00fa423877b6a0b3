"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    transform,
    translate,
    when,
)

from loadledger.functions.columns import ColumnOrName
from loadledger.llm.rows import sparse_join
from loadledger.llm.text import null_to_empty, text_key
from loadledger.workspace import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the Base32-encoded SHA-1 of a payload, as used in WARC digest headers."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")
    )
    return translate(array_join(base32_groups, ""), _RADIX_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    fetched_at: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    gzip: bool = False,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Among identical payloads of at least ``least_revisit_bytes``, the page with the lowest id is a
    ``response`` and the others are ``revisit`` records that refer to it. Null ids sort last, and
    rows that tie for the lowest id are all responses. A null html becomes an empty payload, a null
    URL becomes ``about:blank``, and whitespace in a URL is percent-encoded.

    Each task writes one archive through Spark's text writer, which names it ``part-*.txt`` and
    discards the output of failed attempts. A ``gzip`` archive is compressed as a whole, so it is
    not splittable.
    """
    url = coalesce("url", lit("about:blank"))
    for whitespace in "\t\n\r ":
        url = replace(url, lit(whitespace), lit(f"%{ord(whitespace):02X}"))
    keyed_pages = pages.select(
        "page_id",
        url.alias("url"),
        null_to_empty("html").alias("html"),
        text_key("html").alias("key"),
    )
    dedup_candidates = materialize(
        keyed_pages.filter(octet_length("html") >= least_revisit_bytes).drop("html")
    )
    first_page = F.min(when(isnotnull("page_id"), struct("page_id", "url")))
    originals = materialize(
        dedup_candidates.groupBy("key")
        .agg(first_page.alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    records = sparse_join(
        keyed_pages, originals, "key", census=dedup_candidates
    ).select(_format_record(fetched_at))
    records.write.text(
        output_dir, compression="gzip" if gzip else "none", lineSep="\r\n\r\n"
    )


def _format_record(fetched_at: str) -> Column:
    """Format a page as a WARC record, without the two trailing CRLFs."""
    html, first_page = col("html"), col("first")
    is_revisit = first_page.isNotNull() & ~first_page["page_id"].eqNullSafe(
        col("page_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length(html),
        },
    )
    payload = when(is_revisit, "").otherwise(html)
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(first_page["page_id"], first_page["url"]),
        "WARC-Refers-To-Target-URI": first_page["url"],
        "WARC-Refers-To-Date": lit(fetched_at),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url")),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(html)),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, payload).alias(
        "record"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, including the terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a deterministic name-based UUID, so that a retried task writes identical records."""
    digest = md5(concat_ws(" ", page_id, url, F.hex("key")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
