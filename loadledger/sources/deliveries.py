"""Read and parse the small CSV files that gateways deliver, as one ``content`` row per file.

The format is strict: no quoting, no trimming, LF or CRLF line endings, and timestamps as
``yyyy-MM-dd HH:mm:ss``. Each file has its own header, so columns are resolved by name per file.
If a file has no ``is_anomaly`` column, all of its readings are treated as normal.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    forall,
    get,
    inline,
    lit,
    replace,
    size,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from loadledger.functions.columns import with_pushdown_barrier, is_finite
from loadledger.operators.skew import ensure_min_parallelism
from loadledger.schemas import FEED_COLUMNS, FEED_TYPES
from loadledger.sources.fields import (
    GATEWAY_FORMATS,
    parse_header_layout,
    parse_typed_value,
)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files as ``file_id``, ``file_name``, ``delivered_at`` and ``content``."""
    return _to_deliveries(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    )


def stream_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream files as they land in a directory, with the schema of :func:`read_delivered_files`."""
    return _to_deliveries(
        spark.readStream.text(path, wholetext=True, recursiveFileLookup=True)
    )


def _to_deliveries(raw_files: DataFrame) -> DataFrame:
    modified_at = col("_metadata.file_modification_time")
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(modified_at)
    return raw_files.select(
        xxhash64("_metadata.file_path", modified_at).alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
            "delivered_at"
        ),
        col("value").alias("content"),
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per data line, with its file, raw text, six typed values and reject ``reason``.

    The reason is null for a valid line. Otherwise it is ``field_count`` or the name of the first
    missing or invalid column. ``faultless_file`` is true if every line in the file is valid. Each
    file is a single input row, so computing that flag needs neither a second scan nor a shuffle.
    """
    normalized_content = replace("content", lit("\r\n"), lit("\n"))
    data_lines = F.slice("lines", 2, size("lines"))
    split_lines = transform(
        data_lines,
        lambda line: struct(line.alias("line"), split(line, ",").alias("fields")),
    )
    all_lines_valid = forall("parsed", lambda line: line["reason"].isNull())
    return (
        ensure_min_parallelism(files)
        .withColumn(
            "lines",
            with_pushdown_barrier(array_remove(split(normalized_content, "\n"), "")),
        )
        .withColumn(
            "layout",
            with_pushdown_barrier(parse_header_layout(split(get("lines", 0), ","))),
        )
        .withColumn(
            "parsed",
            with_pushdown_barrier(
                transform(transform(split_lines, _cast_fields), _with_reject_reason)
            ),
        )
        .withColumn("faultless_file", all_lines_valid)
        .select(
            "file_id", "file_name", "delivered_at", inline("parsed"), "faultless_file"
        )
    )


def _cast_fields(line: Column) -> Column:
    """Cast a split line's fields to their column types; missing or invalid values become null."""
    values = {}
    for name, data_type in FEED_TYPES.items():
        raw_value = get(line["fields"], col("layout")[name] - 1)
        values[name] = parse_typed_value(raw_value, data_type, GATEWAY_FORMATS)
    is_unlabelled = col("layout.is_anomaly") == 0
    values["is_anomaly"] = when(is_unlabelled, 0).otherwise(values["is_anomaly"])
    values["device_id"] = when(values["device_id"] != "", values["device_id"])
    field_count_error = when(size(line["fields"]) != col("layout.width"), "field_count")
    struct_fields = {"line": line["line"], **values, "reason": field_count_error}
    return struct(*(value.alias(name) for name, value in struct_fields.items()))


def _with_reject_reason(line: Column) -> Column:
    def is_invalid(name: str) -> Column:
        is_double = FEED_TYPES[name] == "double"
        return (
            ~is_finite(line[name]).eqNullSafe(True)
            if is_double
            else line[name].isNull()
        )

    column_errors = (when(is_invalid(name), name) for name in FEED_COLUMNS)
    return line.withField("reason", coalesce(line["reason"], *column_errors))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed readings, with their source file."""
    return lines.filter(col("reason").isNull()).select(
        "file_id", "file_name", *FEED_COLUMNS
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines as raw text, with their source file and reject reason."""
    return lines.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "line", "reason"
    )
