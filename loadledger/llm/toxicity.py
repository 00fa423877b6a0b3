"""Lexicon-based toxicity scoring with fuzzy matching and quotation detection.

The lexicon is learned from labelled documents. Every word of a text is looked up in it with a
Levenshtein automaton (:mod:`loadledger.llm.fuzzy_trie`). The words and punctuation around a match
determine how much of its weight counts as abuse and how much as quotation, and a logistic
calibration maps the two totals to a probability.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    pmod,
    struct,
)

from loadledger.llm.arrays import apply_batched_udf
from loadledger.llm.fuzzy_trie import FuzzyTrie
from loadledger.llm.labels import Calibration, sample_labelled_documents
from loadledger.llm.rows import pack_columns, unpack_columns
from loadledger.llm.text import utf8_bytes
from loadledger.workspace import materialize

# Here a word is a run of letters and digits that may contain masking characters, as in "id*ot".
_WORD_PATTERN = re.compile(r"\w+(?:[*!@$]\w+)*")
_QUOTED_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|^[ \t]*>.*', re.MULTILINE
)
_OPENING_QUOTES = '"“„«>'
# Words that signal reported speech, and words that address the reader, in four languages.
_REPORTING_WORDS = frozenset(
    "said says wrote writes quoted quotes called word term insult slur "
    "sagte schrieb nannte wort écrit cité traité mot dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein deine toi tu vous tú usted eres".split()
)
_WINDOW_WORDS = 6
# The fraction of a match that counts as quotation inside quotation marks and near a reporting word,
# and the multiplier applied to the remainder when the reader is addressed.
_QUOTED_SHARE = 0.75
_REPORTED_SHARE = 0.5
_ADDRESSED_FACTOR = 1.5

# Priors: the odds that a word is toxic, and the fraction of a toxic word's uses that are abusive.
_TOXIC_WORD_ODDS = 1e-3
_TOXIC_WORD_PRECISION = 0.9
_MIN_TERM_WEIGHT = 0.1
_NUM_FOLDS = 4
# Each task builds its own automaton, so the bounded sample is coalesced to a few partitions.
_SAMPLE_PARTITIONS = 4
_MAX_CACHED_WORDS = 300_000
_EVIDENCE_SCHEMA = "abuse double, quotation double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights from 0 to 1.

    ``misspelt_share`` is the fraction of a term's weight given to a misspelling, 0.5 by default.
    ``innocent`` is an allowlist of ordinary words that would otherwise match as misspellings.
    """

    weights: dict[str, float]
    misspelt_share: dict[str, float] = field(default_factory=dict)
    innocent: frozenset[str] = frozenset()


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration. By default, one plain use of a term scores about 0.7."""

    lexicon: Lexicon
    calibration: Calibration = Calibration(bias=-4.0, weights=(7.0, 1.0))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Iterable[str] = (),
    sample_rows: int = 20_000,
    max_terms: int = 5000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks toxic (1) or not (0).

    Training uses a random sample of at most ``sample_rows`` documents. The lexicon contains the
    ``known_terms`` and at most ``max_terms`` learned ones. The calibration is fitted on a held-out
    quarter of the sample, scored with a lexicon learned from the rest. Without labels, only the
    known terms are used.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", sample_rows, seed)
    sample = sample.withColumn("unseen", pmod("draw", _NUM_FOLDS) == 0)
    counts = _count_words(sample).coalesce(_SAMPLE_PARTITIONS)
    known_weights = {term.lower(): 1.0 for term in known_terms}
    train_lexicon, full_lexicon = (
        _learn_lexicon(counts.select("word", f"{subset}.*"), known_weights, max_terms)
        for subset in ("seen", "whole")
    )
    holdout = sample.filter("unseen").coalesce(_SAMPLE_PARTITIONS)
    holdout_evidence = holdout.select(
        _extract_evidence(train_lexicon).alias("found"), "label"
    )
    examples = np.array(
        sorted(
            holdout_evidence.select("found.abuse", "found.quotation", "label").collect()
        )
    )
    features, targets = np.hsplit(examples.reshape(-1, 3), [2])
    calibration = ToxicityModel.calibration.refit(
        np.log1p(features), targets.ravel(), pull=0.05
    )
    return ToxicityModel(full_lexicon, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, ``predicted`` (0 or 1) and the evidence: ``abuse``, ``quotation``, ``terms``.

    Scoring uses only the text, without truncation. A null or empty text is scored as having no
    matches. No shuffle is needed, and identical texts get identical scores.
    """
    evidence = pack_columns(docs, found=_extract_evidence(model.lexicon)).select(
        "doc", "found.*"
    )
    abuse_weight, quotation_weight = model.calibration.weights
    weighted_sum = abuse_weight * log1p("abuse") + quotation_weight * log1p("quotation")
    score = 1 / (1 + exp(-model.calibration.bias - weighted_sum))
    predicted = (score >= threshold).cast("int")
    return unpack_columns(
        evidence, "abuse", "quotation", "terms", score=score, predicted=predicted
    )


def _decode_lowercase(batch: pa.RecordBatch) -> list[str]:
    return [
        text.decode(errors="replace").lower() for text in batch.column(0).to_pylist()
    ]


def _count_words(sample: DataFrame) -> DataFrame:
    """Count toxic and clean documents per word, in the training folds (``seen``) and overall (``whole``)."""

    def extract_distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            word_lists = [
                list(set(_WORD_PATTERN.findall(text)))
                for text in _decode_lowercase(batch)
            ]
            yield pa.array(word_lists, pa.list_(pa.string()))

    def count_by_label(condition: Column) -> Column:
        is_toxic = col("label") == 1
        return struct(
            count_if(condition & is_toxic).alias("toxic"),
            count_if(condition & ~is_toxic).alias("clean"),
        )

    words = apply_batched_udf(
        extract_distinct_words, "array<string>", utf8_bytes("text")
    )
    return materialize(
        sample.select("label", "unseen", explode(words).alias("word"))
        .groupBy("word")
        .agg(
            count_by_label(~col("unseen")).alias("seen"),
            count_by_label(lit(True)).alias("whole"),
        )
    )


def _learn_lexicon(
    counts: DataFrame, known_weights: dict[str, float], max_terms: int
) -> Lexicon:
    """Learn a lexicon from the ``toxic`` and ``clean`` document counts of each ``word``.

    A word's weight is the posterior probability that it is a toxic term, rather than an ordinary
    word that appears in toxic documents by chance, times the fraction of its documents that are toxic.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_total, clean_total = (
        n or 0 for n in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    precision = max(_TOXIC_WORD_PRECISION, (1 + base_rate) / 2)
    log_odds = (
        math.log(_TOXIC_WORD_ODDS)
        + toxic * math.log(precision / base_rate)
        + clean * math.log((1 - precision) / (1 - base_rate))
    )
    weight = (toxic / greatest(toxic + clean, lit(1)) / (1 + exp(-log_odds))).alias(
        "weight"
    )
    terms = counts.select("word", weight).filter(col("weight") >= _MIN_TERM_WEIGHT)
    weights = (
        dict(terms.orderBy(desc("weight"), "word").take(max_terms)) | known_weights
    )
    return _calibrate_fuzzy_matches(
        weights, counts.filter(toxic + clean > 0), 20 * max_terms
    )


def _calibrate_fuzzy_matches(
    weights: dict[str, float], counts: DataFrame, max_matches: int
) -> Lexicon:
    """Allowlist false-positive fuzzy matches and estimate each term's misspelling weight."""

    def match_misspellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        trie = FuzzyTrie(weights)
        for batch in batches:
            matches = map(trie.nearest, batch.column(0).to_pylist())
            yield pa.array(
                [match.term if match and match.edits else None for match in matches],
                "utf8",
            )

    counts_with_term = counts.withColumn(
        "term", apply_batched_udf(match_misspellings, "string", "word")
    )
    fuzzy_matches = (
        counts_with_term.dropna().orderBy(desc("clean"), "word").take(max_matches)
    )
    toxic_flags_by_term: dict[str, list[bool]] = {}
    for fuzzy_match in fuzzy_matches:
        toxic_flags_by_term.setdefault(fuzzy_match.term, []).append(
            fuzzy_match.toxic > fuzzy_match.clean
        )
    return Lexicon(
        weights,
        {
            term: (sum(flags) + 1) / (len(flags) + 2)
            for term, flags in toxic_flags_by_term.items()
        },
        frozenset(row.word for row in fuzzy_matches if row.toxic <= row.clean),
    )


def _extract_evidence(lexicon: Lexicon) -> Column:
    """Return a struct of the abuse score, quotation score and matched terms for the ``text`` column."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        scanner = _LexiconScanner(lexicon)
        fields = {
            "abuse": pa.float64(),
            "quotation": pa.float64(),
            "terms": pa.list_(pa.string()),
        }
        for batch in batches:
            yield pa.array(
                list(map(scanner.evidence, _decode_lowercase(batch))), pa.struct(fields)
            )

    return apply_batched_udf(scan_batches, _EVIDENCE_SCHEMA, utf8_bytes("text"))


class _LexiconScanner:
    """Finds lexicon terms in lowercase text and weights each match by its context."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._trie = FuzzyTrie(lexicon.weights)
        self._harmless = set(lexicon.innocent)

    def evidence(self, text: str) -> tuple[float, float, list[str]]:
        uncached_text = " ".join(set(text.split()) - self._harmless)
        matches = self._look_up(set(_WORD_PATTERN.findall(uncached_text)))
        abuse = quotation = 0.0
        if matches:
            words = _WORD_PATTERN.findall(text)
            quoted_positions = _quoted_word_positions(text)
            for index in compress(count(), map(matches.__contains__, words)):
                _, weight = matches[words[index]]
                window = words[
                    max(0, index - _WINDOW_WORDS) : index + _WINDOW_WORDS + 1
                ]
                abuse_factor, quotation_factor = _context_scores(
                    window, index in quoted_positions
                )
                abuse = abuse + weight * abuse_factor
                quotation = quotation + weight * quotation_factor
        return abuse, quotation, sorted({term for term, _ in matches.values()})

    def _look_up(self, words: set[str]) -> dict[str, tuple[str, float]]:
        """Map each matching word to its lexicon term and weight, caching the misses."""
        if len(self._harmless) > _MAX_CACHED_WORDS:
            self._harmless = set(self._lexicon.innocent)
        matches = {}
        for word in words - self._harmless:
            if match := self._trie.nearest(word):
                factor = (
                    self._lexicon.misspelt_share.get(match.term, 0.5)
                    if match.edits
                    else 1.0
                )
                matches[word] = (match.term, factor * self._lexicon.weights[match.term])
            else:
                self._harmless.add(word)
        return matches


def _quoted_word_positions(text: str) -> set[int]:
    """Return the indices of the words that are in quotation marks or on a block-quoted line."""
    positions, offset, word_count = set(), 0, 0
    for quote in (
        _QUOTED_PATTERN.finditer(text)
        if any(mark in text for mark in _OPENING_QUOTES)
        else ()
    ):
        first_index = word_count + len(
            _WORD_PATTERN.findall(text, offset, quote.start())
        )
        offset = quote.end()
        word_count = first_index + len(_WORD_PATTERN.findall(quote[0]))
        positions.update(range(first_index, word_count))
    return positions


def _context_scores(window: list[str], in_quotes: bool) -> tuple[float, float]:
    """Return the abuse and quotation factors for a match, given its context window."""
    is_reported = not _REPORTING_WORDS.isdisjoint(window)
    addresses_reader = not _SECOND_PERSON_WORDS.isdisjoint(window)
    quotation_factor = min(
        1.0, _QUOTED_SHARE * in_quotes + _REPORTED_SHARE * is_reported
    )
    return (1 - quotation_factor) * (
        _ADDRESSED_FACTOR if addresses_reader else 1.0
    ), quotation_factor
