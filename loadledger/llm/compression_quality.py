"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good documents and another on bad ones. Text that resembles
the good documents compresses better with their dictionary. Logistic calibration converts the
difference in compressed size, normalized by text length, into a probability.

A dictionary overfits its training texts, so one pair is trained per cross-validation fold, with
that fold held out. The calibration is fitted on the out-of-fold compression gains. Scoring averages
the gains of all pairs.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod

from loadledger.llm.arrays import apply_batched_udf
from loadledger.llm.labels import Calibration, sample_labelled_documents
from loadledger.llm.rows import pack_columns, unpack_columns
from loadledger.llm.text import utf8_bytes

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Compress in blocks: in a long text, matches against earlier content would outweigh the dictionary.
_BLOCK_BYTES = 2048
# Compressed sizes are whole bytes, so the difference is mostly noise for very short texts. Adding
# this constant to the text length shrinks their gain towards zero.
_SMOOTHING_BYTES = 64
# Prior calibration: odds of 3:1 at zero gain, increasing with each percent saved.
_PRIOR = Calibration(bias=math.log(3), weights=(1.0,))


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def advantage(self) -> Callable[[bytes], float]:
        """Return a function that computes a text's compression gain.

        The gain is the bytes saved by the good dictionary relative to the bad one, as a percentage
        of the smoothed text length.
        """
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dict_data),
                write_dict_id=False,
            ).compress
            for dict_data in (self.good, self.bad)
        )

        def compute_gain(text: bytes) -> float:
            bytes_saved = sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text)
            )
            return 100 * bytes_saved / (len(text) + _SMOOTHING_BYTES)

        return compute_gain


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: one dictionary pair per fold and a logistic calibration."""

    pairs: tuple[DictionaryPair, ...]
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 6000,
    sample_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 256 * 2**10,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on documents that ``labels`` (``doc_id``, ``quality``) marks good (1) or bad (0).

    Training uses a random sample of at most ``sample_rows`` whole documents and ``sample_bytes`` of
    text. A class without examples gets an empty dictionary, so without labels all scores are 0.75.
    """
    sample_df = sample_labelled_documents(docs, labels, "quality", sample_rows, seed)
    folds = _collect_folds(sample_df, sample_bytes)
    pairs, gains = [], []
    for held_out in folds:
        train_examples = [
            example for fold in folds if fold is not held_out for example in fold
        ]
        pairs.append(_train_dictionary_pair(train_examples, dictionary_bytes))
        gains += map(pairs[-1].advantage(), (text for text, _ in held_out))
    targets = np.array([label for fold in folds for _, label in fold])
    return QualityModel(tuple(pairs), _PRIOR.refit(np.array(gains), targets, pull=0.1))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the whole text is good, and ``predicted`` (0 or 1).

    Null or empty text is scored as having zero compression gain. Scoring requires no shuffle, and
    identical texts get identical scores.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        gain_funcs = [pair.advantage() for pair in model.pairs]
        for batch in batches:
            texts = batch.column(0).to_pylist()
            mean_gain = np.mean(
                [list(map(gain_func, texts)) for gain_func in gain_funcs], axis=0
            )
            yield pa.array(model.calibration.probability(mean_gain[:, None]))

    scored_df = pack_columns(
        docs, score=apply_batched_udf(score_batches, "double", utf8_bytes("text"))
    )
    return unpack_columns(
        scored_df, "score", predicted=(col("score") >= threshold).cast("int")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with columns unchanged."""
    scored_df = score_quality(pack_columns(docs, text="text"), model, threshold)
    return unpack_columns(scored_df.filter(col("predicted") == 1))


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _collect_folds(
    sample_df: DataFrame, sample_bytes: int
) -> list[list[tuple[bytes, int]]]:
    """Collect ``(text, label)`` pairs by fold, in ``draw`` order, up to each fold's byte budget."""
    fold = pmod("draw", _NUM_FOLDS)
    text_size = octet_length("text")
    fold_budget = sample_bytes // _NUM_FOLDS
    examples_df = (
        sample_df.filter(text_size <= fold_budget // 8)
        .withColumn(
            "used", F.sum(text_size).over(Window.partitionBy(fold).orderBy("draw"))
        )
        .filter(col("used") <= fold_budget)
        .select("draw", utf8_bytes("text"), "label")
    )
    folds = [[] for _ in range(_NUM_FOLDS)]
    for draw, text, label in sorted(examples_df.collect()):
        folds[draw % _NUM_FOLDS].append((bytes(text), label))
    return folds


def _train_dictionary_pair(
    examples: Sequence[tuple[bytes, int]], dict_size: int
) -> DictionaryPair:
    """Train one dictionary per class.

    Lines that occur in multiple documents are excluded, as they would displace class-specific text.
    """
    doc_frequency = Counter(
        line for text, _ in examples for line in set(text.split(b"\n"))
    )
    blocks = {0: [], 1: []}
    for text, label in examples:
        unique_text = b"\n".join(
            line for line in text.split(b"\n") if not line or doc_frequency[line] == 1
        )
        blocks[label] += _split_into_blocks(unique_text)
    return DictionaryPair(
        good=_train_dictionary(blocks[1], dict_size),
        bad=_train_dictionary(blocks[0], dict_size),
    )


def _train_dictionary(blocks: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"".join(blocks)[:dict_size]
