"""Read WARC archives in parallel splits, ignoring false record boundaries inside payloads.

A task that starts in the middle of a file can only search for a line that begins with the magic
string ``WARC/1.``, but a payload may contain that too, or even a whole valid archive. Every such
line is therefore only a *candidate*. Its header gives the offset of its successor, and the real
records are the chain of successors from the start of the file.

Consecutive candidates that each point to the next form a run (``stretch``) that needs no search.
The chain between runs is resolved by pointer jumping, which doubles the distance covered with every
join. These steps use only offsets. Payloads are read in a second scan and are shuffled only if they
contain the magic string.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    isnotnull,
    last,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    row_number,
    rtrim,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)

from loadledger.functions.columns import ColumnOrName
from loadledger.llm.rows import sparse_join
from loadledger.operators.ordering import with_preceding_max, with_running_total
from loadledger.workspace import RollingCheckpoint, materialize

_MAGIC = "WARC/1."
_RECORD_DELIMITER = "\n" + _MAGIC
_BLANK_LINE = "\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when the chain of records doesn't span a file from start to end."""


def header_field(header: ColumnOrName, name: str) -> Column:
    """Return the value of the first field called ``name`` (case-insensitive); null if absent or empty."""
    value = regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def read_warc(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob) into one row per record.

    The columns are ``record_type``, ``record_id``, ``url``, ``refers_to``, the full ``header`` and
    the binary ``payload``, which is the record's block without any HTTP header. Files that end in
    ``.gz`` are supported, but each is read by a single task. Empty files have no records.

    A truncated or corrupt file raises :class:`CorruptArchiveError`. With ``strict=False``, the
    records before the corruption are returned instead; later data is indistinguishable from a payload.
    """
    fragments = _read_fragments(spark, path)
    candidates = _verify_candidates(_build_candidates(fragments))
    if strict:
        _validate_complete_files(candidates)
    partial_fragments = materialize(_partial_fragments(candidates))
    is_first = col("offset") == col("owner.offset")
    piece = when(is_first, _restore_magic("value")).otherwise(
        concat(lit(_MAGIC), "value")
    )
    sorted_pieces = sort_array(collect_list(struct("offset", piece.alias("piece"))))[
        "piece"
    ]
    reassembled_records = (
        sparse_join(fragments, partial_fragments.dropna(), "fragment", "inner")
        .groupBy("owner")
        .agg(array_join(sorted_pieces, "\n").alias("record"), F.max("end").alias("end"))
        .filter(col("owner.successor") <= col("end"))
    )
    intact_records = sparse_join(
        fragments, partial_fragments, "fragment", "left_anti"
    ).select(_restore_magic("value"))
    return _parse_records(reassembled_records.select("record").union(intact_records))


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Split the files at every candidate into ``value``, ``file``, ``split`` and a ``fragment`` id.

    The delimiter (line feed and magic string) is not included in either adjacent value.
    """
    scan = spark.read.text(path, lineSep=_RECORD_DELIMITER).select(
        col("value").cast("binary"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )
    # Spark sizes splits by the executors available when a job starts. Building a DataFrame on the
    # scan's RDD pins the splits, so a fragment has the same id in both scans.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan._jdf.rdd(), scan._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark).withColumns(
        {
            "value": col("value").cast("string"),
            "fragment": monotonically_increasing_id(),
        }
    )


def _restore_magic(col_name: str) -> Column:
    """Prepend the magic string if missing. Only a file's first fragment keeps it after splitting."""
    has_magic = col(col_name).startswith(_MAGIC)
    return when(has_magic, col(col_name)).otherwise(concat(lit(_MAGIC), col_name))


def _extract_header(value: ColumnOrName) -> Column:
    return substring_index(value, _BLANK_LINE, 1)


def _with_sizes(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's ``size``, including its trailing delimiter, and declared size (``claims``)."""
    header = col("header")
    content_length = header_field("header", "Content-Length")
    is_valid = header.rlike(r"^WARC/1\.[01]\r\n") & content_length.rlike(
        r"^[0-9]{1,15}\z"
    )
    declared_size = (
        octet_length(header) + content_length.try_cast("long") + 2 * len(_BLANK_LINE)
    )
    text = concat(_restore_magic("value"), lit("\n"))
    return fragments.withColumn(
        "header", when(text.contains(_BLANK_LINE), _extract_header(text))
    ).select(
        "file",
        "split",
        "fragment",
        (octet_length("value") + len(_RECORD_DELIMITER)).alias("size"),
        col("value").startswith(_MAGIC).alias("has_magic"),
        when(is_valid, declared_size).alias("claims"),
    )


def _build_candidates(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's ``offset``, ``end``, ``successor`` and run (``stretch``).

    A file's last fragment ends one byte past EOF. The successor is null without a valid header.
    A run is identified by its ``last`` candidate, and its ``exit`` is that candidate's successor.
    """
    sizes = materialize(_with_sizes(fragments))
    start = col("sum") - col("size")
    declared_size = when(col("has_magic") == (start == 0), col("claims"))
    with_offsets = (
        with_running_total(
            sizes, "sum", "size", keys=["file"], segment="split", order=["fragment"]
        )
        .withColumn("offset", greatest(start - len(_MAGIC), lit(0)))
        .withColumns(
            {
                "end": col("sum") - len(_MAGIC),
                "successor": col("offset") + declared_size,
            }
        )
    )
    reverse_window = Window.partitionBy("file", "split").orderBy(desc("offset"))
    is_run_end = (row_number().over(reverse_window) == 1) | ~col(
        "successor"
    ).eqNullSafe(col("end"))
    run_key = struct(col("offset").alias("last"), col("successor").alias("exit"))
    return materialize(
        with_offsets.withColumn("stretch", when(is_run_end, run_key))
        .withColumn("stretch", last("stretch", ignorenulls=True).over(reverse_window))
        .drop("size", "sum", "has_magic", "claims")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``is_record``: whether the candidate is reachable from the start of the file."""
    entry_offset = explode(array(lit(0), "stretch.exit")).alias("offset")
    entry_points = candidates.filter(col("offset") == col("stretch.last")).select(
        "file", entry_offset
    )
    checkpoint = RollingCheckpoint()
    nodes = checkpoint.replace(
        candidates.join(entry_points, ["file", "offset"], "left_semi").selectExpr(
            "file", "offset", "stretch", "stretch.exit AS jump", "offset = 0 AS reached"
        )
    )
    # After n iterations, a jump spans 2**n runs and the first 2**n runs of each chain are reached.
    while not nodes.filter("reached and jump is not null").isEmpty():
        jump_targets = nodes.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("file", "offset AS jump", "jump AS onward")
        nodes = checkpoint.replace(
            nodes.join(jump_targets, ["file", "offset"], "left")
            .join(next_jumps, ["file", "jump"], "left")
            .withColumn("reached", col("reached") | isnotnull("landed"))
            .selectExpr("file", "offset", "stretch", "onward AS jump", "reached")
        )
    reached_runs = nodes.filter("reached").selectExpr(
        "file", "stretch", "offset AS entrance"
    )
    is_record = (col("offset") >= col("entrance")).eqNullSafe(True)
    return candidates.join(reached_runs, ["file", "stretch"], "left").withColumn(
        "is_record", is_record
    )


def _validate_complete_files(candidates: DataFrame) -> None:
    chain_end = F.max(when(col("is_record"), col("successor")).otherwise(0))
    corrupt_file = (
        candidates.groupBy("file")
        .agg(chain_end.alias("chain_end"), (F.max("end") - 1).alias("size"))
        .filter("chain_end != size")
        .first()
    )
    if corrupt_file is not None:
        raise CorruptArchiveError(
            f"the records of {corrupt_file.file} lead to byte {corrupt_file.chain_end} of {corrupt_file.size}"
        )


def _partial_fragments(candidates: DataFrame) -> DataFrame:
    """Return the fragments that aren't a complete record, with the record they belong to as ``owner``."""
    is_complete_record = col("is_record") & (col("successor") <= col("end"))
    partial_fragments = candidates.filter(~is_complete_record.eqNullSafe(True))
    record = when(col("is_record"), struct("offset", "successor", "fragment"))
    ordering_kwargs = {"keys": ["file"], "segment": "split", "order": ["offset"]}
    partial_fragments = with_preceding_max(
        partial_fragments, "open", record, **ordering_kwargs
    )
    latest_record = coalesce(record, "open")
    owner = when(col("offset") < latest_record["successor"], latest_record)
    return partial_fragments.select("fragment", "offset", "end", owner.alias("owner"))


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_body(text: Column, length: Column) -> Column:
        body_offset = octet_length(_extract_header(text)) + len(_BLANK_LINE)
        return substring(text.cast("binary"), body_offset + 1, length)

    block = col("block")
    content_length = header_field("header", "Content-Length").cast("int")
    is_http = lower(header_field("header", "Content-Type")).startswith(
        "application/http"
    )
    payload = when(
        is_http, extract_body(block.cast("string"), F.length(block))
    ).otherwise(block)
    return (
        records.withColumn("header", make_valid_utf8(_extract_header("record")))
        .withColumn("block", extract_body(col("record"), content_length))
        .select(
            header_field("header", "WARC-Type").alias("record_type"),
            header_field("header", "WARC-Record-ID").alias("record_id"),
            header_field("header", "WARC-Target-URI").alias("url"),
            header_field("header", "WARC-Refers-To").alias("refers_to"),
            "header",
            payload.alias("payload"),
        )
    )
