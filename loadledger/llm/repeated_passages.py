"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

Building a suffix array of the whole corpus would shuffle many times the corpus size. Instead:

1. Each window of ``length`` bytes is assigned an *anchor* (minimizer): its q-gram with the smallest
   hash. Equal windows have equal anchors at equal offsets, and about a hundred consecutive windows
   share one anchor.
2. The anchor q-grams define the initial buckets. Only their hashes are shuffled. Most buckets have
   a single member and need no further work.
3. For the remaining buckets, the text around each anchor is fetched, and each task runs bucket
   pointer refinement (:mod:`loadledger.llm.suffix_array`) on whole buckets until windows differ or
   prove equal. Equality is decided by comparing bytes; hashes are only used for partitioning.
4. A bucket too large for one task is salted into random sub-buckets. Each reports its own repeats
   and emits one copy of each distinct window, and those restart at step 1 with longer q-grams.

Passages measured in words have no fixed byte length. For those, the same search runs on texts in
which each word is replaced by its 64-bit hash, and the spans are mapped back to the original text.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    lit,
    lpad,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from loadledger.functions.columns import with_pushdown_barrier
from loadledger.llm.arrays import (
    run_start_mask,
    explode_batch,
    iter_rows,
    rolling_hash,
    slice_batches,
    sliding_window_reduce,
)
from loadledger.llm.rows import lookup_texts, pack_columns, sparse_join, unpack_columns
from loadledger.llm.suffix_array import find_repeated_windows
from loadledger.llm.text import (
    WORD_PATTERN,
    bind_once,
    text_key,
    utf8_bytes,
    with_excerpts,
    split_words,
)
from loadledger.operators.skew import get_shuffle_partitions
from loadledger.workspace import materialize

_MIN_WINDOW_LENGTH = 16
_CODE_BYTES = 8
# Each pass divides the number of candidate anchor q-grams per window by this factor.
_NARROWING_FACTOR = 16
_WINDOWS_AT_ONCE = 2**18
_BYTES_AT_ONCE = 2**20
_ANCHORS_SCHEMA = (
    "key binary, start int, windows int, anchor int, echo int, bucket long"
)
# Each row is a repeated span of a text or, if ``data`` is set, a segment for the next pass.
_MATCHES_SCHEMA = "text binary, start int, stop int, data binary"


def annotate_repeats(
    docs: DataFrame,
    length: int = 400,
    *,
    min_words: int | None = None,
    bucket_size: int = 8192,
) -> DataFrame:
    """Add ``spans``, the repeated UTF-8 byte ranges, and ``kept``, the remaining bytes.

    A byte is repeated if it lies in a substring of ``length`` bytes that also occurs at another
    position, in the same document or a different one. All occurrences are removed, and duplicate
    rows count as separate documents. Spans are maximal and sorted, each with a zero-based ``start``
    and a ``stop``. Null, empty and short texts have no spans. ``bucket_size`` limits how much of a
    bucket one task processes and does not affect the result.

    If ``min_words`` is set, any sequence of that many words that occurs more than once also counts
    as repeated, regardless of byte length or spacing. The span includes the whitespace between them.
    """
    kept_bytes = bind_once(
        utf8_bytes("doc.text"), lambda data: _remove_spans(data, col("spans"))
    ).cast("binary")
    return unpack_columns(
        _with_spans(docs, length, min_words, bucket_size), "spans", kept=kept_bytes
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    *,
    min_words: int | None = None,
    bucket_size: int = 8192,
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`annotate_repeats` removed from ``text``.

    A character that a span partly covers is removed entirely. ``n_chars`` is updated if the column
    exists. Documents without spans are unchanged, and documents left empty are dropped.
    """
    has_spans = F.size("spans") > 0
    remaining_text = col("rest")
    cleaned_text = bind_once(
        utf8_bytes("doc.text"),
        lambda data: _remove_spans(data, _align_spans_to_characters(data, "spans")),
    )
    updated_doc = col("doc").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        )
    return unpack_columns(
        _with_spans(docs, length, min_words, bucket_size)
        .select(
            "doc", with_pushdown_barrier(when(has_spans, cleaned_text)).alias("rest")
        )
        .filter(~remaining_text.eqNullSafe(""))
        .select(
            when(remaining_text.isNull(), col("doc"))
            .otherwise(updated_doc)
            .alias("doc")
        )
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, which may not be valid UTF-8."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], octet_length(data))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return array_join(gaps, "")


def _align_spans_to_characters(data: Column, spans: str) -> Column:
    """Widen each span to the enclosing UTF-8 character boundaries."""

    def snap_to_boundary(position: Column, direction: int) -> Column:
        candidates = array(*(position + direction * step for step in range(4)))
        boundaries = F.filter(
            candidates,
            lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
        )
        return greatest(coalesce(get(boundaries, 0), position), lit(0))

    def widen_span(span: Column) -> Column:
        start = snap_to_boundary(span["start"], -1)
        stop = snap_to_boundary(span["stop"], 1)
        return struct(start.alias("start"), stop.alias("stop"))

    return transform(spans, widen_span)


def _with_spans(
    docs: DataFrame, length: int, min_words: int | None, bucket_size: int
) -> DataFrame:
    """Return the packed documents joined to their repeated ``spans``."""
    if length < _MIN_WINDOW_LENGTH or bucket_size < 2:
        raise ValueError(
            f"length must be at least {_MIN_WINDOW_LENGTH}, and bucket_size at least 2"
        )
    if min_words is not None and min_words * _CODE_BYTES < _MIN_WINDOW_LENGTH:
        raise ValueError(
            f"min_words must be at least {_MIN_WINDOW_LENGTH // _CODE_BYTES}"
        )
    matches, searched_keys = _find_repeats(
        _build_segments(docs, length, utf8_bytes("text")), length, bucket_size
    )
    if min_words is not None:
        word_matches, word_searched_keys = _find_word_repeats(
            docs, min_words, bucket_size
        )
        matches = matches.union(word_matches)
        searched_keys = searched_keys.union(word_searched_keys)
    spans = materialize(_merge_spans(matches))
    joined = sparse_join(
        pack_columns(docs, key=text_key("text")), spans, "key", census=searched_keys
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _build_segments(docs: DataFrame, min_bytes: int, data: Column) -> DataFrame:
    """Return the ``key`` and ``data`` of each text with at least ``min_bytes`` bytes."""
    eligible_docs = docs.filter(octet_length("text") >= min_bytes)
    return eligible_docs.select(text_key("text").alias("key"), data.alias("data"))


def _find_repeats(
    segments: DataFrame, length: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the matches and one row per segment searched. Each pass leaves fewer windows."""
    choices = length * 2 // 3
    anchors = initial_anchors = _compute_anchors(segments, length, choices)
    matches_by_pass = [_compare_buckets(segments, anchors, length, bucket_size)]
    while not (segments := _next_pass_segments(matches_by_pass[-1])).isEmpty():
        choices = max(1, choices // _NARROWING_FACTOR)
        anchors = _compute_anchors(segments, length, choices, seed=len(matches_by_pass))
        matches_by_pass.append(_compare_buckets(segments, anchors, length, bucket_size))
    return reduce(DataFrame.union, matches_by_pass), initial_anchors.filter("start = 0")


def _find_word_repeats(
    docs: DataFrame, count: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`_find_repeats` on windows of ``count`` words, returning byte spans of the text."""

    def to_text_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _to_record_batch(
                (key, start, stop, None)
                for key, data, spans in iter_rows(batch)
                for start, stop in _word_spans(data, spans)
            )

    word_hashes = transform(
        split_words("text"), lambda w: lpad(F.hex(xxhash64(w)), 2 * _CODE_BYTES, "0")
    )
    min_bytes = 2 * count - 1
    hashed_segments = _build_segments(
        docs, min_bytes, unhex(array_join(word_hashes, ""))
    )
    matches, searched_keys = _find_repeats(
        hashed_segments, count * _CODE_BYTES, bucket_size
    )
    hash_spans = materialize(_merge_spans(matches))
    texts = lookup_texts(
        _build_segments(docs, min_bytes, utf8_bytes("text")), hash_spans
    )
    return (
        texts.select("key", "data", "spans").mapInArrow(to_text_spans, _MATCHES_SCHEMA),
        searched_keys,
    )


def _word_spans(data: bytes, hash_spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Yield, for each span, the byte range of the words whose hashes it fully covers."""
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN.encode(), data)]
    for span in hash_spans:
        first = -(-span["start"] // _CODE_BYTES)
        last = span["stop"] // _CODE_BYTES - 1
        yield word_offsets[first][0], word_offsets[last][1]


def _to_record_batch(matches: Iterator[tuple]) -> pa.RecordBatch:
    schema = pa.schema(
        {"text": "binary", "start": "int32", "stop": "int32", "data": "binary"}
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(matches), pa.struct(schema)))


def _next_pass_segments(matches: DataFrame) -> DataFrame:
    """Return the unresolved segments, keyed by the 16-byte text key plus the decimal offset."""
    key = concat("text", col("start").cast("string").cast("binary"))
    return matches.filter("data is not null").select(key.alias("key"), "data")


def _compute_anchors(
    segments: DataFrame, length: int, choices: int, seed: int = 0
) -> DataFrame:
    """Return the ``bucket`` of each run of ``windows`` from ``start`` that share an ``anchor``.

    Periodic text produces consecutive runs with identical bytes. Only the first is emitted, with
    ``echo`` set to the number of windows in the omitted runs. All of these windows are repeated.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = [
                (row, _anchor_runs(data, start, length, choices, seed))
                for row, data in enumerate(batch["data"].to_pylist())
                for start in range(0, len(data) - length + 1, _WINDOWS_AT_ONCE)
            ]
            if chunks:
                rows, runs = zip(*chunks, strict=True)
                yield explode_batch(batch.select(["key"]).take(list(rows)), list(runs))

    return materialize(segments.mapInArrow(find_anchors, _ANCHORS_SCHEMA))


def _anchor_runs(
    data: bytes, offset: int, length: int, choices: int, seed: int
) -> dict[str, np.ndarray]:
    data, gram_size = (
        data[offset : offset + _WINDOWS_AT_ONCE + length - 1],
        length - choices + 1,
    )
    hashes = rolling_hash(data, gram_size)
    # Pack the position into the low bits so that ties on the minimum hash go to the leftmost q-gram.
    minimizers = sliding_window_reduce(
        (hashes.astype(np.int64) << 30) + np.arange(len(hashes)), choices, np.minimum
    )
    starts = np.flatnonzero(run_start_mask(minimizers))
    window_counts = np.diff(starts, append=len(minimizers))
    anchors = minimizers[starts] % 2**30
    buckets = [
        xxhash.xxh3_64_intdigest(data[pos : pos + gram_size], seed)
        for pos in anchors.tolist()
    ]
    buckets = np.array(buckets, np.uint64).view(np.int64)

    is_new = run_start_mask(buckets, window_counts)
    for run in np.flatnonzero(~is_new).tolist():
        prev_start = starts[run - 1]
        start = starts[run]
        size = window_counts[run] + length - 1
        is_new[run] = data[prev_start : prev_start + size] != data[start : start + size]
    new_runs = np.flatnonzero(is_new)
    columns = {
        "start": starts[new_runs] + offset,
        "windows": window_counts[new_runs],
        "anchor": (anchors - starts)[new_runs],
        "echo": np.add.reduceat(window_counts, new_runs) - window_counts[new_runs],
    }
    return {name: values.astype(np.int32) for name, values in columns.items()} | {
        "bucket": buckets[new_runs]
    }


def _extract_passages(
    segments: DataFrame, anchors: DataFrame, length: int, bucket_size: int
) -> DataFrame:
    """Return the ``data`` of each run in an unresolved bucket, and its sub-bucket (``share``)."""
    unresolved_buckets = materialize(
        anchors.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.max("echo").alias("echo"))
        .filter("members > 1 or echo > 0")
        .select("bucket", ceil(col("members") / bucket_size).alias("shares"))
    )
    runs = collect_set(struct("start", "windows", "anchor", "echo", "bucket", "shares"))
    requests = materialize(
        sparse_join(anchors, unresolved_buckets, "bucket", "inner")
        .groupBy("key")
        .agg(runs.alias("runs"))
    )
    excerpts = with_excerpts("runs", lambda run: run["windows"] + (length - 1))
    offset = coalesce(substring("key", 17, 10).cast("string").try_cast("int"), lit(0))
    # Number of windows from the start of the run that are known to repeat without any comparison.
    known_repeats = when(
        (col("copies") > 1) | (col("echo") > 0), col("windows") + col("echo")
    )
    return (
        lookup_texts(segments, requests)
        .select("key", "copies", inline(excerpts))
        .select(
            "bucket",
            pmod(xxhash64("key", "start", "bucket"), "shares").alias("share"),
            substring("key", 1, 16).alias("text"),
            (offset + col("start")).alias("start"),
            "data",
            "anchor",
            known_repeats.alias("certain"),
            (col("shares") > 1).alias("partial"),
        )
    )


def _compare_buckets(
    segments: DataFrame, anchors: DataFrame, length: int, bucket_size: int
) -> DataFrame:
    """Run one pass over the unresolved buckets, returning repeated spans and next-pass segments."""

    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _batch_by_bucket(batches):
            yield _to_record_batch(_find_matches(group, length))

    return materialize(
        _extract_passages(segments, anchors, length, bucket_size)
        # Set the partition count explicitly: repeats compress well, so Spark would over-coalesce.
        .repartition(get_shuffle_partitions(segments.sparkSession), "bucket", "share")
        .sortWithinPartitions("bucket", "share")
        .mapInArrow(refine_buckets, _MATCHES_SCHEMA)
    )


def _batch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """Yield the sorted passages in groups of about 1 MB, never splitting a sub-bucket."""
    group, group_bytes, current_key = [], 0, None
    for batch in slice_batches(batches):
        for bucket, sub_bucket, *passage in iter_rows(batch):
            if group_bytes >= _BYTES_AT_ONCE and (bucket, sub_bucket) != current_key:
                yield group
                group, group_bytes = [], 0
            group.append(passage)
            group_bytes = group_bytes + len(passage[2])
            current_key = (bucket, sub_bucket)
    if group:
        yield group


def _find_matches(passages: list[list], length: int) -> Iterator[tuple]:
    text_keys, starts, contents, anchors, known_repeats, is_partial = zip(
        *passages, strict=True
    )
    window_counts = np.array([len(content) - length + 1 for content in contents])
    is_repeated, is_redundant = find_repeated_windows(
        contents, np.array(anchors), length
    )
    for key, start, count in zip(text_keys, starts, known_repeats, strict=True):
        if count:
            yield key, start, start + count + length - 1, None
    needs_comparison = np.repeat(
        [count is None for count in known_repeats], window_counts
    )
    for row, first, last in _true_runs(is_repeated & needs_comparison, window_counts):
        yield text_keys[row], starts[row] + first, starts[row] + last + length, None
    for row, first, last in _true_runs(
        ~is_redundant & np.repeat(is_partial, window_counts), window_counts
    ):
        yield text_keys[row], starts[row] + first, None, contents[row][
            first : last + length
        ]


def _true_runs(flags: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Return the row, first index and last index of each run of true values within a row.

    ``flags`` is a flattened ragged array whose row lengths are ``counts``.
    """
    row_ends = np.cumsum(counts)
    is_run_start = run_start_mask(flags)
    is_run_start[row_ends[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.append(run_starts[1:], len(flags)) - 1
    run_starts, run_ends = run_starts[flags[run_starts]], run_ends[flags[run_starts]]
    rows = np.searchsorted(row_ends, run_starts, "right")
    row_offsets = (row_ends - counts)[rows]
    return zip(
        rows.tolist(),
        (run_starts - row_offsets).tolist(),
        (run_ends - row_offsets).tolist(),
        strict=True,
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Return the ``spans`` for each text ``key``, merging adjacent and overlapping ones."""
    starts, stops = col("starts"), col("stops")
    # With starts and stops sorted independently, a gap occurs where a start exceeds the prior stop.
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: ~(get(starts, i + 1) <= stop).eqNullSafe(True)
    )
    spans = zip_with(
        merged_starts,
        merged_stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return (
        matches.filter("stop is not null")
        .groupBy(col("text").alias("key"))
        .agg(
            *(
                sort_array(collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "stop")
            )
        )
        .select("key", spans.alias("spans"))
    )
