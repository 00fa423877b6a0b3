"""Read and write the CSV interchange format: files of any size with a header and six feed columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from loadledger.functions.clock import truncate_to_second
from loadledger.functions.columns import with_pushdown_barrier
from loadledger.operators.skew import lookup_join
from loadledger.operators.validation import ValidationError, has_required_values
from loadledger.schemas import FEED_SCHEMA, FEED_COLUMNS, FEED_TYPES
from loadledger.sources.fields import (
    INTERCHANGE_FORMATS,
    parse_header_layout,
    parse_typed_value,
)
from loadledger.workspace import materialize

# Standard CSV quoting, with no whitespace trimming on read or write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs, an empty field reads as null but "" stays an empty string.
_READ_OPTIONS = _DIALECT | {"nullValue": "\0"}

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,\n]*+),'
_MAX_LINES_PER_RECORD = 100
_FILE_COLUMNS = ("source_file", "header", "layout")


def write_readings_csv(feed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the feed columns as CSV with a header in each file, preserving values and row order."""
    output_df = feed.select(*FEED_COLUMNS).withColumn(
        "timestamp", col("timestamp").cast("string")
    )
    output_df.write.options(**_DIALECT).csv(path, mode=mode)


def normalize_for_export(feed: DataFrame) -> DataFrame:
    """Truncate timestamps to seconds and convert empty ids to null, as external systems expect."""
    return feed.withColumns(
        {
            "timestamp": truncate_to_second("timestamp"),
            "device_id": nullif("device_id", lit("")),
        }
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by this module, failing fast on any other format."""
    return (
        spark.read.schema(FEED_SCHEMA)
        .options(**_READ_OPTIONS)
        .csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    )


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, resolving each file's columns from its own header.

    Returns the six typed columns, ``source_file`` and ``bad_record``. A value that fails strict
    type parsing is null, as are all values of a record with the wrong number of fields or from a
    file without a header; ``bad_record`` then holds the raw record, and is null for complete rows.
    A missing ``is_anomaly`` column defaults to 0. Empty lines and repeated headers are skipped.

    A first pass, which parses no records, detects each file's header and whether any quoted field
    spans multiple lines. Each multiline file is reassembled in a single task; other files are split
    across tasks.
    """
    lines = _read_lines(spark, path)
    file_formats = materialize(_detect_file_formats(lines))
    header_count, has_multiline = file_formats.agg(
        count("header"), bool_or("multiline")
    ).first()
    if not header_count:
        raise ValidationError(f"no feed was delivered: {path} holds not even a header")
    lines = lookup_join(lines, file_formats, ["file"])
    records = lines.filter("not multiline").select(*_FILE_COLUMNS, "line")
    if has_multiline:
        records = records.unionByName(
            _join_multiline_records(lines.filter("multiline"))
        )
    return _parse_records(records)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line``, keeping any CR, with its ``source_file`` and position (``place``)."""
    split_offset = col("_metadata.file_block_start").alias("split")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("source_file"),
        xxhash64("_metadata.file_path").alias("file"),
        struct(split_offset, monotonically_increasing_id().alias("number")).alias(
            "place"
        ),
        col("value").alias("line"),
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _has_unbalanced_quotes(line: Column) -> Column:
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def _detect_file_formats(lines: DataFrame) -> DataFrame:
    """Detect each file's ``header`` (first line containing ``device_id``) and ``multiline`` flag."""
    line = col("line")
    # All non-header lines share a null grouping key, which reduces a file to two or three rows.
    header_candidate = when(
        line.contains("device_id") & (col("place.split") == 0), line
    )
    header = min_by(_strip_carriage_return(line), when(line.isNotNull(), col("number")))
    return (
        lines.groupBy("file", header_candidate.alias("line"))
        .agg(
            F.min("place.number").alias("number"),
            bool_or(_has_unbalanced_quotes(line)).alias("odd"),
        )
        .groupBy("file")
        .agg(header.alias("header"), bool_or("odd").alias("multiline"))
        .withColumn("layout", parse_header_layout(_fields(col("header"))))
    )


def _fields(record: Column) -> Column:
    """Split a record into an array of field strings, stopping at the first malformed quote."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN))
    plain_fields = transform(split(record, ","), lambda field: when(field != "", field))
    return when(
        record.contains('"'), transform(quoted_fields, _unquote_field)
    ).otherwise(plain_fields)


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records by concatenating lines from one unbalanced quote to the next.

    If the quotes are too far apart or the result has the wrong field count, the quote is treated as
    unmatched. The lines then stay separate, so one malformed line doesn't invalidate the others.
    """
    file_window = Window.partitionBy("source_file").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    line_number = col("number")
    is_unbalanced = _has_unbalanced_quotes(col("line"))
    prior_unbalanced_count = col("odd_before")
    within_line_limit = (
        line_number - col("last_odd") < _MAX_LINES_PER_RECORD
    ).eqNullSafe(True)
    # Restart quote pairing whenever the previous unbalanced quote is beyond the line limit.
    pairing_offset = F.max(
        when(is_unbalanced & ~within_line_limit, prior_unbalanced_count)
    ).over(preceding_window)
    is_continuation = within_line_limit & (
        (prior_unbalanced_count - pairing_offset) % 2 == 1
    )
    joined_record = array_join("lines", "\n")
    is_valid_record = size(_fields(_strip_carriage_return(joined_record))) == col(
        "layout.width"
    )
    return (
        lines.withColumn("number", row_number().over(file_window))
        .withColumn("odd_before", count_if(is_unbalanced).over(preceding_window))
        .withColumn(
            "last_odd", F.max(when(is_unbalanced, line_number)).over(preceding_window)
        )
        .withColumn(
            "first", when(is_continuation, col("last_odd")).otherwise(line_number)
        )
        .groupBy(*_FILE_COLUMNS, "first")
        .agg(
            sort_array(collect_list(struct(line_number, "line")))["line"].alias("lines")
        )
        .withColumn(
            "line",
            explode(
                when(is_valid_record, array(joined_record)).otherwise(col("lines"))
            ),
        )
        .select(*_FILE_COLUMNS, "line")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Split and cast records in two steps; one step generates code too large to JIT-compile."""
    record, layout = col("line"), col("layout")
    values = {
        name: parse_typed_value(
            get("fields", layout[name] - 1), data_type, INTERCHANGE_FORMATS
        )
        for name, data_type in FEED_TYPES.items()
    }
    values["is_anomaly"] = when(layout["is_anomaly"] == 0, 0).otherwise(
        values["is_anomaly"]
    )
    typed_struct = struct(*(value.alias(name) for name, value in values.items()))
    bad_record = when(~has_required_values(FEED_TYPES), record).alias("bad_record")
    return (
        records.withColumn("line", _strip_carriage_return(record))
        .filter((record != "") & ~record.eqNullSafe(col("header")))
        .withColumn("fields", _fields(record))
        .withColumn(
            "values",
            with_pushdown_barrier(
                when(size("fields") == layout["width"], typed_struct)
            ),
        )
        .select("*", "values.*")
        .select(*FEED_COLUMNS, "source_file", bad_record)
    )
