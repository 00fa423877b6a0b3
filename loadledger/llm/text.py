"""Column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    unhex,
)

from loadledger.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Cast the text to binary, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_words(text: ColumnOrName) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def text_key(text: ColumnOrName) -> Column:
    """Return the first 16 bytes of the text's SHA-256, for use as a join or grouping key."""
    return unhex(substring(sha2(utf8_bytes(text), 256), 1, 32))


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating and copying ``value`` once even if ``func`` loops over it."""
    return transform(array(value), func)[0]


def with_excerpts(
    spans: ColumnOrName, get_length: Callable[[Column], Column]
) -> Column:
    """Add a ``data`` field to each struct in ``spans``: the ``data`` column sliced from ``start``."""

    def add_excerpt(data: Column, span: Column) -> Column:
        return span.withField(
            "data", substring(data, span["start"] + 1, get_length(span))
        )

    return bind_once(
        "data", lambda data: transform(spans, lambda span: add_excerpt(data, span))
    )
