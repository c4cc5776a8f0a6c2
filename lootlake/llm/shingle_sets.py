"""Word and shingle hashes of whole texts as numpy arrays, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pandas.util import hash_array

#: Bytes of text that are split into words at a time, so that long texts need little more memory than their hashes.
PIECE = 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _pieces(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > PIECE and (space := _SPACE.search(data, start + PIECE)):
        yield data[start : space.start()]
        start = space.end()
    yield data[start:]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which each input bit reaches all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word, with A-Z as lower case; white space (ASCII) separates words."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    parts = [np.array(found, dtype=object) for piece in _pieces(data) if (found := piece.split())]
    return np.concatenate([hash_array(p, categorize=False) for p in parts]) if parts else np.empty(0, np.uint64)


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every `length` consecutive words, as signed numbers.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    found = word_hashes(text)
    span = min(length, len(found))
    if not span:
        return found.view(np.int64)
    total = np.zeros(len(found) - span + 1, np.uint64)
    for k in range(span):
        total = mixed(total + found[k : k + len(total)] * _FACTOR)
    return np.unique(total.view(np.int64))
