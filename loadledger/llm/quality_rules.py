"""Unsupervised quality filtering: two fixed rules followed by robust outlier detection.

Each text is mapped to a vector of statistics, transformed so that typical documents are roughly
normally distributed. Location and covariance are estimated per language and source with the
minimum covariance determinant (MCD), which is robust to low-quality documents. A document is
rejected if its Mahalanobis distance from that estimate is too large. No Python runs on the
executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from loadledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis,
)
from loadledger.llm.rows import broadcast_join_if_small
from loadledger.llm.text import WORD_PATTERN, bind_once, null_to_empty, split_words
from loadledger.workspace import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_WINDOW_WORDS = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Document features, each scaled so that one unit is a negligible difference. Ratios use additive
# smoothing so that a single unusual word doesn't make a short text an outlier.
_FEATURE_EXPRS = (
    "ln(n_words) / 0.5",
    "ln((word_chars + 50) / (n_words + 10)) / 0.08",
    "sqrt(n_symbols / (word_chars + 200)) / 0.03",
    "sqrt(n_capitals / (word_chars + 200)) / 0.06",
    "sqrt(n_non_letters / (word_chars + 200)) / 0.08",
    "sqrt(n_dup_lines / (n_lines + 2)) / 0.2",
    "sqrt(n_repeat_words / (n_words + 10)) / 0.12",
)
# Reference groups in fallback order. A document is scored against the first that is large enough.
_SCOPE_EXPRS = ("to_json(array(lang, source))", "to_json(array(lang))", "'[]'")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, counts over the full text, and ``base_failed``.

    - ``word_chars``, ``n_capitals``, ``n_non_letters``: total, uppercase and non-letter characters
      in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and duplicates of an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 10 words, or more than 20% repeated words. Empty texts fail.
    """
    tokenized_df = docs.select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        split_words("text").alias("words"),
        F.filter(
            split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    ).withColumn("letters", array_join("words", ""))
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length("letters"),
        "n_symbols": regexp_count("letters", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("letters", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("letters", lit(r"\P{L}")),
    }
    is_too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    return tokenized_df.select(
        "doc_id",
        "lang",
        "source",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_too_repetitive)


def evaluate_quality_rules(
    docs: DataFrame,
    *,
    support: float = 0.7,
    confidence: float = 0.9999,
    least_peers: int = 100
) -> DataFrame:
    """Return each document's :func:`text_statistics`, Mahalanobis ``distance`` and ``kept`` flag.

    The MCD estimates are fitted on documents that pass the fixed rules, deduplicated by feature
    vector within each language and source. ``support`` is the fraction of the most typical points
    used for each estimate. The distance cutoff would retain ``confidence`` of normally distributed
    data.

    A null language or source forms its own group. A group with fewer than ``least_peers`` documents
    falls back to its language, and then to the whole corpus. If the corpus is also too small,
    ``distance`` is null and the document is kept. ``distance`` is also null if a fixed rule fails.
    """
    dimensions = len(_FEATURE_EXPRS)
    features = array(*map(F.expr, _FEATURE_EXPRS))
    stats_df = materialize(text_statistics(docs))
    distinct_df = materialize(
        stats_df.filter("not base_failed")
        .select("lang", "source", features.alias("point"))
        .distinct()
    )
    points_df = distinct_df.select(
        explode(array(*map(F.expr, _SCOPE_EXPRS))).alias("scope"), "point"
    )
    estimates_df = fit_mcd(
        points_df, dimensions, support=support, least_points=least_peers
    )
    num_estimates = estimates_df.count()
    stats_cols = stats_df.columns

    stats_df = stats_df.withColumns(
        {
            "point": when(~col("base_failed"), features),
            "distance": lit(None).cast("double"),
        }
    )
    for scope_expr in _SCOPE_EXPRS:
        scoped_df = stats_df.withColumn(
            "scope", when(isnull("distance"), F.expr(scope_expr))
        )
        distance = coalesce("distance", sqrt(F.abs(squared_mahalanobis(dimensions))))
        stats_df = broadcast_join_if_small(
            scoped_df, estimates_df, num_estimates, ["scope"], "left"
        ).select(*stats_cols, "point", distance.alias("distance"))
    is_outlier = col("distance") ** 2 > chi_square_quantile(confidence, dimensions)
    is_kept = ~col("base_failed") & ~is_outlier.eqNullSafe(True)
    return stats_df.select(*stats_cols, "distance", is_kept.alias("kept"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, sorting n-grams to avoid pairwise comparison."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def ngram_with_start(_: Column, start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    # Fast path: most texts have no repeats, and distinct hashes prove it without building n-grams.
    hashes = transform(start_words, lambda _, start: xxhash64(*ngram_at(start)))
    all_distinct = size(array_distinct(hashes)) >= size(words) - (_WINDOW_WORDS - 1)
    starts = bind_once(
        sort_array(transform(start_words, ngram_with_start)), find_repeated_starts
    )
    return when(all_distinct, 0).otherwise(bind_once(starts, count_covered_words))
