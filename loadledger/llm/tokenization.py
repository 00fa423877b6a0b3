"""BPE tokenization that encodes text shared between documents only once.

1. Each text is split where a rolling hash of the last few bytes falls below a threshold. Boundaries
   depend only on content, so a passage yields the same chunks wherever it appears.
2. Chunks are grouped by digest, not by text, to find those that occur in more than one document.
3. Each shared chunk is read from one of its documents and encoded.
4. Each document is assembled from these precomputed tokens and the unshared text between them, and
   the tokens at each boundary are re-encoded until they are consistent (:meth:`ByteBpe.append`).

Documents without a shared chunk are encoded in their input partition, without a shuffle.
"""

import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    inline,
    make_valid_utf8,
    struct,
)

from loadledger.llm.arrays import (
    apply_batched_udf,
    explode_batch,
    iter_rows,
    rolling_hash,
    slice_batches,
)
from loadledger.llm.byte_bpe import ByteBpe
from loadledger.llm.rows import (
    HOT_DOCUMENTS,
    lookup_texts,
    pack_columns,
    sparse_join,
    unpack_columns,
)
from loadledger.llm.text import text_key, utf8_bytes, with_excerpts
from loadledger.operators.skew import lookup_join
from loadledger.workspace import materialize

_HASHED_BYTES = 16
_WORD_END = re.compile(rb"[^\x00-\x20][ \n]")


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, *, chunk_bytes: int = 1024, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the text, identical to encoding it without chunking.

    ``chunk_bytes`` is the mean chunk size and affects only performance. With ``round_trip``, the
    ids are also decoded in the same pass, into ``decoded``. A null or empty text has no ids.
    Invalid UTF-8 is encoded as U+FFFD. Consecutive rows with the same text are encoded only once.
    """
    key = text_key("text")
    data = utf8_bytes(make_valid_utf8("text"))
    texts = docs.select(
        key.alias("key"), F.hash("doc_id").alias("holder"), data.alias("data")
    )
    chunks = materialize(content_defined_chunks(texts, chunk_bytes))
    encoded_chunks = materialize(encode_shared_chunks(texts, chunks, bpe))
    encoded_chunks_by_text = materialize(
        lookup_join(chunks, encoded_chunks, ["digest"], hot_rows=HOT_DOCUMENTS)
        .dropDuplicates(["key", "start"])
        .groupBy("key")
        .agg(collect_list(struct("start", "length", "tokens")).alias("ready"))
    )
    joined = sparse_join(
        pack_columns(docs, key=key),
        encoded_chunks_by_text,
        "key",
        census=chunks.filter("start = 0"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        previous_text, ids = None, None
        for batch in batches:
            encodings = []
            for text, shared_chunks in iter_rows(batch):
                if text != previous_text:
                    previous_text = text
                    ids = _assemble_token_ids(text, shared_chunks or [], bpe)
                encodings.append(ids)
            decoded = [
                bpe.decode(encoding) if round_trip else None for encoding in encodings
            ]
            columns = [_to_list_array(encodings), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    inputs = utf8_bytes(make_valid_utf8("doc.text")), "ready"
    result = apply_batched_udf(
        encode_batches, "ids array<int>, decoded string", *inputs
    )
    tokenized = joined.select("doc", result.alias("result")).select("doc", "result.*")
    return (
        unpack_columns(tokenized, "ids", "decoded")
        if round_trip
        else unpack_columns(tokenized, "ids")
    )


def decode_documents(encoded_docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, including special tokens. Null ids are skipped."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [bpe.decode(ids.values.drop_null()) for ids in batch.column(0)], "utf8"
            )

    ids = coalesce("ids", F.array().cast("array<int>"))
    return unpack_columns(
        pack_columns(
            encoded_docs, decoded=apply_batched_udf(decode_batches, "string", ids)
        ),
        "decoded",
    )


def content_defined_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split ``texts`` (``key``, ``holder``, ``data``) into chunks, each with a span and ``digest``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = [
                _split_into_chunks(data, chunk_bytes)
                for data in batch["data"].to_pylist()
            ]
            yield explode_batch(batch.select(["key", "holder"]), chunks)

    return texts.mapInArrow(
        chunk_batches, "key binary, holder int, start int, length int, digest binary"
    )


def encode_shared_chunks(
    texts: DataFrame, chunks: DataFrame, bpe: ByteBpe
) -> DataFrame:
    """Return ``digest`` and packed ``tokens`` for each distinct chunk found in multiple documents."""
    chunks_to_encode = materialize(
        chunks.groupBy("digest")
        .agg(
            F.min(struct("key", "start", "length")).alias("place"),
            (F.min("holder") < F.max("holder")).alias("shared"),
        )
        .filter("shared")
        .groupBy("place.key")
        .agg(
            collect_list(struct("digest", "place.start", "place.length")).alias(
                "chunks"
            )
        )
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [bpe.encode(data).tobytes() for (data,) in iter_rows(batch)],
                pa.binary(),
            )

    return (
        lookup_texts(texts, chunks_to_encode)
        .select(inline(with_excerpts("chunks", lambda chunk: chunk["length"])))
        .select(
            "digest",
            apply_batched_udf(encode_batches, "binary", "data").alias("tokens"),
        )
    )


def _split_into_chunks(data: bytes, chunk_bytes: int) -> dict[str, np.ndarray]:
    """Split at character boundaries, and only once a word has ended, to keep re-encoding local."""
    min_chunk_bytes = chunk_bytes // 4
    is_candidate = rolling_hash(data[:-1], _HASHED_BYTES) < 2**32 // (
        chunk_bytes - min_chunk_bytes + 1
    )
    starts, search_start = [0], 0
    for boundary in (np.flatnonzero(is_candidate) + _HASHED_BYTES).tolist():
        if boundary - starts[-1] >= min_chunk_bytes and data[boundary] & 0xC0 != 0x80:
            if _WORD_END.search(data, search_start, boundary):
                starts.append(boundary)
            search_start = boundary
    ends = [*starts[1:], len(data)]
    digests = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]
    return {
        "start": np.array(starts, np.int32),
        "length": np.subtract(ends, starts, dtype=np.int32),
        "digest": np.array(digests, dtype=object),
    }


def _assemble_token_ids(data: bytes, encoded_chunks: list[dict], bpe: ByteBpe) -> array:
    """Encode a text, reusing the precomputed tokens in ``encoded_chunks``."""
    ids, offset = array("i"), 0
    for chunk in sorted(encoded_chunks, key=lambda chunk: chunk["start"]):
        if offset < chunk["start"]:
            bpe.append(ids, bpe.encode(data[offset : chunk["start"]]))
        bpe.append(ids, array("i", chunk["tokens"]))
        offset = chunk["start"] + chunk["length"]
    bpe.append(ids, bpe.encode(data[offset:]))
    return ids


def _to_list_array(encodings: Sequence[array]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, encodings)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(encodings), np.int32)
    )
