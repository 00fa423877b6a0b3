"""Executor-side byte-level BPE tokenizer that encodes, decodes and exactly joins encoded chunks."""

import itertools
import json
import re
import unicodedata
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Splits text into pre-tokens. BPE merges apply only within a pre-token.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No pre-token spans the end of a word, so the text on either side is tokenized independently.
_WORD_END = re.compile(r"\S[ \n]")
_INITIAL_CONTEXT_SIZE = 8
_MAX_FAST_PIECE_LENGTH = 4096


@dataclass(frozen=True)
class ByteBpe:
    """Produces the same ids as the ``tokenizers`` library, without inserted tokens or padding.

    ``tiktoken`` applies the same merges four times as fast, so it is used as a fast path when the
    results are guaranteed to match: the vocabulary ids follow merge order, and no character's class
    depends on the Unicode version that either library was built with.
    """

    _spellings: Broadcast
    _general: Broadcast
    _quick: Broadcast | None
    _unsettled_character: re.Pattern

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file and broadcast the tokenizer (a few MB) to executors."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        char_to_byte = _byte_alphabet().get
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            bytes(map(char_to_byte, token)): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        id_to_bytes = {token_id: token for token, token_id in ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        broadcast = spark.sparkContext.broadcast
        fast_encoder = None
        if _ids_match_merge_order(tokenizer, model):
            fast_encoder = broadcast(
                tiktoken.Encoding(
                    "",
                    pat_str=_PRETOKENIZE_PATTERN,
                    mergeable_ranks=ranks,
                    special_tokens=special_tokens,
                )
            )
        return cls(
            broadcast(token_bytes),
            broadcast(tokenizer),
            fast_encoder,
            _unsettled_character(),
        )

    def encode(self, data: bytes) -> array:
        """Encode UTF-8 text as token ids. Special token strings map to their special token ids."""
        text = data.decode()
        is_unicode_stable = data.isascii() or not self._unsettled_character.search(text)
        if self._quick is None or not is_unicode_stable or _has_long_run(data):
            return array(
                "i", self._general.value.encode(text, add_special_tokens=False).ids
            )
        return array(
            "i",
            self._quick.value.encode_to_numpy(text, allowed_special="all").tobytes(),
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return self._spell(ids).decode(errors="replace")

    def append(self, ids: array, chunk: array) -> None:
        """Extend ``ids`` in place to encode its text followed by the text of ``chunk``.

        Tokens around the boundary are re-encoded with a doubling context size until, on both sides,
        the new tokens match the original ones over a span that contains the end of a word. No merge
        crosses the end of a word, so the result is exact.
        """
        context_size = _INITIAL_CONTEXT_SIZE
        while ids and chunk:
            start = self._character_start(ids, len(ids) - context_size)
            stop = self._character_start(chunk, context_size)
            tail, head = ids[start:], chunk[:stop]
            reencoded = self.encode(self._spell(tail + head))
            prefix_text = self.decode(_common_prefix(reencoded, tail))
            suffix_text = self.decode(_common_prefix(reencoded[::-1], head[::-1])[::-1])
            left_matches = start == 0 or _WORD_END.search(prefix_text)
            if left_matches and (stop == len(chunk) or _WORD_END.search(suffix_text)):
                ids[start:], chunk = reencoded, chunk[stop:]
                break
            context_size *= 2
        ids += chunk

    def _spell(self, ids: Sequence[int]) -> bytes:
        token_bytes = self._spellings.value
        ids = np.asarray(ids, np.int32)
        tokens = token_bytes.take(ids[(ids >= 0) & (ids < len(token_bytes))])
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def _character_start(self, ids: array, index: int) -> int:
        """Return the last token position at or before ``index`` on a UTF-8 character boundary."""
        index = min(max(index, 0), len(ids))
        while (
            0 < index < len(ids)
            and self._spellings.value[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index -= 1
        return index


def _common_prefix(left: array, right: array) -> array:
    mismatches = (
        i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return left[: next(mismatches, len(right))]


def _has_long_run(data: bytes) -> bool:
    """Check for a word or whitespace run long enough to make ``tiktoken`` quadratic or fail."""
    if len(data) <= _MAX_FAST_PIECE_LENGTH:
        return False
    codes = np.frombuffer(data, np.uint8)
    word_ends = np.flatnonzero(
        (codes[:-1] > 0x20) & (codes[:-1] < 0x80) & (codes[1:] == 0x20)
    )
    return (
        np.diff(word_ends, prepend=0, append=len(data)).max() > _MAX_FAST_PIECE_LENGTH
    )


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(char in model["vocab"] for char in _byte_alphabet())
        and not any(
            any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _ids_match_merge_order(tokenizer: Tokenizer, model: dict) -> bool:
    """Return whether merging by lowest resulting token id is equivalent to the listed order."""
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    added_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    return (
        all(prev_id < next_id for prev_id, next_id in itertools.pairwise(ids))
        and len(model["vocab"].keys() - added_tokens) == 0x100 + len(merged_tokens)
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def _unsettled_character() -> re.Pattern:
    """Build a regex for characters whose class may depend on the Unicode version.

    It matches code points that are unassigned, are above U+1FFFF, or have moved into or out of the
    letter, number or separator categories since Unicode 3.2.
    """

    def is_stable(code_point: int) -> bool:
        old = unicodedata.ucd_3_2_0.category(chr(code_point))
        new = unicodedata.category(chr(code_point))
        return new != "Cn" and (old[0] == new[0] or {old[0], new[0]}.isdisjoint("LNZ"))

    runs = (
        list(run)
        for stable, run in itertools.groupby(range(0x20000), is_stable)
        if stable
    )
    return re.compile(
        "[^" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]"
    )
