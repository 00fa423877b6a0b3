"""Task-local suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading eight bytes, and each has a pointer to its bucket.
A bucket whose suffixes share a prefix of some depth is refined by sorting them on the pointers of
the suffixes at that offset. The pointers are updated in place, so each refinement doubles the
depth. All buckets are refined together, which keeps the depth exact and vectorizes well in NumPy.

The passages being compared are aligned on an anchor, so it is enough to sort the suffixes at every
eighth byte from it. The remaining unaligned bytes are compared in a final step.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from loadledger.llm.arrays import run_start_mask, concat_ranges

_QGRAM_BYTES = 8


class SuffixBuckets:
    """The suffixes of a sequence of ``qgrams``, sorted by their first ``depth`` q-grams.

    ``suffixes`` is the suffix array, and ``pointers[i]`` is the index at which the bucket of suffix
    ``i`` starts. ``tied`` holds the suffix array indices of suffixes in non-singleton buckets.
    """

    def __init__(self, qgrams: np.ndarray, depth: int):
        self.suffixes = np.argsort(qgrams)
        # Positions past the end sort before everything else.
        self.pointers = np.full(len(qgrams) + depth, -1)
        self.tied = np.arange(len(qgrams))
        self._point_to_buckets(self.suffixes, qgrams[self.suffixes])
        self._refine(1, depth)

    def _refine(self, sorted_depth: int, depth: int) -> None:
        if sorted_depth >= depth or not len(self.tied):
            return
        offset = min(sorted_depth, depth - sorted_depth)
        suffixes = self.suffixes[self.tied]
        keys = (self.pointers[suffixes] << 32) + self.pointers[suffixes + offset]
        order = np.argsort(keys, kind="stable")
        self.suffixes[self.tied] = suffixes = suffixes[order]
        self._point_to_buckets(suffixes, keys[order])
        self._refine(sorted_depth + offset, depth)

    def _point_to_buckets(self, suffixes: np.ndarray, keys: np.ndarray) -> None:
        """Assign each run of equal ``keys`` among the tied suffixes to its own bucket."""
        is_bucket_start = run_start_mask(keys)
        self.pointers[suffixes] = np.maximum.accumulate(self.tied * is_bucket_start)
        self.tied = self.tied[~_singleton_mask(is_bucket_start)]


def find_repeated_windows(
    passages: Sequence[bytes], anchors: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return repeated and redundant masks over all ``length``-byte windows, in passage order.

    A window is detected as repeated if an identical one lies at the same offset from its passage's
    anchor. In each group of identical windows, all but one are redundant.
    """
    sizes = np.array([len(passage) for passage in passages])
    left_pads = _QGRAM_BYTES + -anchors % _QGRAM_BYTES
    padded_sizes = -(-(left_pads + sizes) // _QGRAM_BYTES) * _QGRAM_BYTES
    text = b"".join(
        (bytes(left_pad) + passage).ljust(size, b"\0")
        for left_pad, passage, size in zip(
            left_pads.tolist(), passages, padded_sizes.tolist(), strict=True
        )
    )
    qgrams = np.frombuffer(text + bytes(2 * _QGRAM_BYTES), ">u8").astype(np.uint64)
    starts = concat_ranges(
        np.cumsum(padded_sizes) - padded_sizes + left_pads, sizes - length + 1
    )
    is_window_start, is_repeated, is_redundant = np.zeros(
        (3, _QGRAM_BYTES * len(qgrams)), dtype=bool
    )
    is_window_start[starts] = True
    for windows, is_bucket_start in _group_equal_windows(
        qgrams, is_window_start, length
    ):
        is_repeated[windows[~_singleton_mask(is_bucket_start)]] = is_redundant[
            windows
        ] = True
        is_redundant[np.minimum.reduceat(windows, np.flatnonzero(is_bucket_start))] = (
            False
        )
    return is_repeated[starts], is_redundant[starts]


def _group_equal_windows(
    qgrams: np.ndarray, is_window_start: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window offsets grouped by content, with a mask marking the start of each group.

    A window is the last ``head_bytes`` bytes of a q-gram, ``depth`` whole q-grams, and a tail.
    """
    depth = (length - _QGRAM_BYTES + 1) // _QGRAM_BYTES
    buckets = SuffixBuckets(qgrams, depth)
    tied_suffixes = buckets.suffixes[buckets.tied]
    for head_bytes in range(_QGRAM_BYTES):
        suffixes = tied_suffixes[
            is_window_start[tied_suffixes * _QGRAM_BYTES - head_bytes]
        ]
        is_bucket_start = run_start_mask(buckets.pointers[suffixes])
        _refine_buckets(
            suffixes,
            is_bucket_start,
            qgrams[suffixes - 1] & np.uint64(256**head_bytes - 1),
        )
        for offset, tail_bytes in enumerate(
            range(length - head_bytes - depth * _QGRAM_BYTES, 0, -_QGRAM_BYTES),
            start=depth,
        ):
            _refine_buckets(
                suffixes,
                is_bucket_start,
                qgrams[suffixes + offset]
                >> np.uint64(8 * max(_QGRAM_BYTES - tail_bytes, 0)),
            )
        yield suffixes * _QGRAM_BYTES - head_bytes, is_bucket_start


def _refine_buckets(
    suffixes: np.ndarray, is_bucket_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort and split, in place, the buckets whose suffixes have different ``keys``."""
    bucket_ids = np.cumsum(is_bucket_start)
    needs_split = np.zeros(len(suffixes) + 1, dtype=bool)
    needs_split[bucket_ids[run_start_mask(keys) & ~is_bucket_start]] = True
    indices = np.flatnonzero(needs_split[bucket_ids])
    order = indices[np.lexsort((keys[indices], bucket_ids[indices]))]
    suffixes[indices] = suffixes[order]
    is_bucket_start[indices] |= run_start_mask(keys[order])


def _singleton_mask(is_bucket_start: np.ndarray) -> np.ndarray:
    return (
        is_bucket_start & np.append(is_bucket_start[1:], True)[: len(is_bucket_start)]
    )
