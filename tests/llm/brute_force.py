"""What the operators must return, computed in the plainest way on one machine."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, start=1):
        above, row = row, [i]
        for j, b in enumerate(other, start=1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def compute_text_statistics(text):
    """Words, their characters, symbols, repeated lines, repeated words, and the fixed rules."""
    found = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(found[start : start + 5]) for start in range(len(found) - 4)]
    counts = Counter(windows)
    repeated = {
        i + j
        for i, window in enumerate(windows)
        if counts[window] > 1
        for j in range(5)
    }
    return (
        len(found),
        sum(map(len, found)),
        sum(letter in "#*$%&|<>" for letter in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(found) < 10 or 100 * len(repeated) > 20 * len(found),
    )


def simhash(text):
    found = split_words(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    shingles = [
        " ".join(found[i : i + 3]) for i in range(max(len(found) - 2, bool(found)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_component_roots(ids, linked):
    """For each row of the square matrix ``linked``, the least id that its links lead to."""
    least = np.array(ids)
    while True:
        lower = np.minimum(least, np.where(linked, least, least.max()).min(axis=1))
        if (lower == least).all():
            return least.tolist()
        least = lower


def within_hamming_distance(codes, distance):
    codes = np.array(codes, np.uint64)
    return np.bitwise_count(codes[:, None] ^ codes) <= distance


def find_repeated_spans(texts, length):
    """For each text, the longest ranges of bytes covered by a window that occurs twice."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    spans = [[] for _ in texts]
    for text, own in zip(texts, spans, strict=True):
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                own.append(
                    (
                        own.pop()[0] if own and start <= own[-1][1] else start,
                        start + length,
                    )
                )
    return spans


def find_repeated_word_spans(texts, count):
    """For each text, the bytes of each longest run of words in windows that occur twice."""
    found = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for text in texts
    ]
    windows = [
        [
            b" ".join(word[0] for word in own[i : i + count])
            for i in range(len(own) - count + 1)
        ]
        for own in found
    ]
    counts = Counter(window for own in windows for window in own)
    spans = []
    for places, own in zip(found, windows, strict=True):
        runs = []
        for first in (i for i, window in enumerate(own) if counts[window] > 1):
            runs.append(
                (
                    runs.pop()[0] if runs and first <= runs[-1][1] else first,
                    first + count,
                )
            )
        spans.append(
            [(places[first].start(), places[stop - 1].end()) for first, stop in runs]
        )
    return spans


def merged(spans):
    result = []
    for start, stop in sorted(spans):
        if result and start <= result[-1][1]:
            start = result[-1][0]
            stop = max(stop, result.pop()[1])
        result.append((start, stop))
    return result


def without_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def compute_mix_targets(sizes, weights, budget, max_epochs):
    """Each source's target, by clamping and sharing out the excess until none is left."""
    targets, left = {}, budget * sum(sizes.values())
    while free := [source for source in sizes if source not in targets]:
        shares = {
            source: left * weights[source] / sum(map(weights.get, free))
            for source in free
        }
        over = {
            s: float(max_epochs * sizes[s])
            for s in free
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= over or shares
        left -= sum(over.values())
    return targets


def build_archive_records(pages):
    """For pages as id and html: id, payload size and digest, record type, and page referred to."""
    rows, first = [], {}
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original = first.setdefault(payload, page_id)
        kind = ("response", None) if original == page_id else ("revisit", original)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *kind))
    return rows


def build_cosine_adjacency(vectors, labels, threshold):
    vectors = np.array(vectors, np.float64)
    labels = np.array(labels)
    norms = np.linalg.norm(vectors, axis=1)
    close = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    return close & (labels[:, None] == labels) & ~np.eye(len(labels), dtype=bool)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
